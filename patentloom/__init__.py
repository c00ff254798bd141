"""Patent analytics on Spark: build tables, reports and streaming counts from raw TSV records."""

from patentloom.model.corpus import Corpus
from patentloom.model.stored import StoredModel
from patentloom.session import build_session

__all__ = ["Corpus", "StoredModel", "build_session"]
