"""Sources for messages and logs: a live broker, a Parquet archive, or a directory of tables."""

from orderweir.sources.archive import Archive
from orderweir.sources.broker import Broker

MessageSource = Archive | Broker

__all__ = ["Archive", "Broker", "MessageSource"]
