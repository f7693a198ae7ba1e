"""Product recommendations using popularity, nearest-neighbour and latent factor models."""

from tabulark.plans.ratings.ingest import ratings_csv_ingest, stream_product_ratings
from tabulark.plans.ratings.neighbourhood import (
    product_similarity,
    rating_knn_predictions,
)

__all__ = [
    "product_similarity",
    "rating_knn_predictions",
    "ratings_csv_ingest",
    "stream_product_ratings",
]
