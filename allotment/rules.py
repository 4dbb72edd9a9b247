"""Sales rules and constants shared by all jobs."""

# Each item is sold at most once. A person buys at most CAP items and should request at most LIST_LIMIT.
CAP = 3
LIST_LIMIT = 10

# Winner selection policies; see ``operators.allocation.item_winners``.
ANCHORED = "anchored"
LEAST_DEGREE = "least_degree"
POLICIES = (ANCHORED, LEAST_DEGREE)

PAIR_COLUMNS = ("person_id", "item_id")


def validate_cap(cap: int) -> None:
    """Raise ``ValueError`` if ``cap`` is less than 1, since no purchases would be allowed."""
    if cap < 1:
        raise ValueError(f"cap must be at least 1, got {cap}")
