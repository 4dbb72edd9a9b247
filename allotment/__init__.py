"""Allocate scarce items to the people who request them, using Spark."""

from allotment.operators.allocation import allocate, item_winners
from allotment.operators.audit import InvalidAllocation, require_feasible, violations
from allotment.operators.offers import refill_unsold
from allotment.plans.files import allocate_files, load_request_archives, maximize_files
from allotment.session import build_session
from allotment.sources.load_ledger import ChangedInput
from allotment.sources.result_file import write_result
from allotment.sources.staged_lines import UnreadableInput
from allotment.sources.store import StoredTable
from allotment.sources.text_files import read_requests

__all__ = [
    "ChangedInput",
    "InvalidAllocation",
    "StoredTable",
    "UnreadableInput",
    "allocate",
    "allocate_files",
    "build_session",
    "item_winners",
    "load_request_archives",
    "maximize_files",
    "read_requests",
    "refill_unsold",
    "require_feasible",
    "violations",
    "write_result",
]
