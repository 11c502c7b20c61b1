"""Daily exchange rates on Spark: a Bronze ingestion log, Silver rates and Gold metrics."""

from fxstrata.session import build_session
from fxstrata.sources.dataset import Dataset
from fxstrata.store import RateStore

__all__ = ["Dataset", "RateStore", "build_session"]
