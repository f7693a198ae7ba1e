"""Standard integer encodings for the categorical columns of the credit customers table."""

CATEGORY_CODES = {
    "checking_status": {"<0": 0, "0<=X<200": 1, "no checking": 2, ">=200": 3},
    "credit_history": {
        "critical/other existing credit": 0,
        "existing paid": 1,
        "delayed previously": 2,
        "no credits/all paid": 3,
        "all paid": 4,
    },
    "purpose": {
        "radio/tv": 0,
        "education": 1,
        "furniture/equipment": 2,
        "new car": 3,
        "business": 3,
        "used car": 4,
        "domestic appliance": 4,
        "repairs": 5,
        "other": 6,
        "retraining": 7,
    },
    "savings_status": {
        "no known savings": 0,
        "<100": 1,
        "500<=X<1000": 2,
        ">=1000": 3,
        "100<=X<500": 4,
    },
    "employment": {"unemployed": 0, ">=7": 1, "1<=X<4": 2, "4<=X<7": 3, "<1": 4},
    "personal_status": {
        "male single": 0,
        "female div/dep/mar": 1,
        "male div/sep": 2,
        "male mar/wid": 3,
    },
    "other_parties": {"none": 0, "guarantor": 1, "co applicant": 2},
    "property_magnitude": {
        "no known property": 0,
        "real estate": 1,
        "life insurance": 2,
        "car": 3,
    },
    "other_payment_plans": {"none": 0, "bank": 1, "stores": 2},
    "housing": {"for free": 0, "own": 1, "rent": 2},
    "job": {
        "unskilled resident": 0,
        "skilled": 1,
        "high qualif/self emp/mgmt": 2,
        "unemp/unskilled non res": 3,
    },
    "own_telephone": {"none": 0, "yes": 1},
    "foreign_worker": {"no": 0, "yes": 1},
    "credit_class": {"bad": 0, "good": 1},
}
