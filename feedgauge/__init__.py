"""Product analytics, monitoring and experiment analysis for a feed-and-messenger app, on Spark."""

from feedgauge.periods import Period
from feedgauge.session import get_session
from feedgauge.sources.dataset import CatalogDataset, Dataset

__all__ = ["CatalogDataset", "Dataset", "Period", "get_session"]
