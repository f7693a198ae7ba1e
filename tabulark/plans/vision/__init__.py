"""Computer vision plans: leaf disease classification and safety gear detector evaluation."""

from tabulark.plans.vision.classifier import image_batch_scoring, image_classifier
from tabulark.plans.vision.detection import (
    detection_box_matches,
    detection_map,
    site_gear_compliance,
)
from tabulark.plans.vision.pictures import (
    image_augment,
    image_folder_scan,
    image_preprocess,
)

__all__ = [
    "detection_box_matches",
    "detection_map",
    "image_augment",
    "image_batch_scoring",
    "image_classifier",
    "image_folder_scan",
    "image_preprocess",
    "site_gear_compliance",
]
