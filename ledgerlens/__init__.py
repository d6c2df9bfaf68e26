"""Anti-money-laundering analytics over bank transfers, built on Apache Spark."""

from ledgerlens.model import Ledger
from ledgerlens.session import build_session
from ledgerlens.sources.ledger_store import LedgerStore
from ledgerlens.sources.tables import open_ledger

__all__ = ["Ledger", "LedgerStore", "build_session", "open_ledger"]
