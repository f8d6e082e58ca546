"""PySpark lakehouse jobs: a partitioned CSV lake, layered curation and document ingestion."""

from tarnhouse.session import build_session
from tarnhouse.storage.lakehouse import Lakehouse

__all__ = ["Lakehouse", "build_session"]
