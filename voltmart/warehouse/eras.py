"""Adoption era configuration, which defines the model years a warehouse accepts and their labels."""

import re
from collections.abc import Iterable
from itertools import pairwise

from voltmart.domain import ERAS, Era, Eras
from voltmart.sources.store import Transaction, Snapshot

_ERAS_METADATA_KEY = "eras"


def parse_eras(labels: Iterable[str]) -> Eras:
    """Parse and validate eras from labels that end in a year range, such as 'Mass Market (2020-2024)'."""

    def parse_label(label: str) -> Era:
        match = re.fullmatch(r"(\w+).*\((\d{4})-(\d{4})\)", label)
        if not match:
            raise ValueError(
                f"Expected a label like 'Mass Market (2020-2024)', not {label!r}"
            )
        return Era(match[1].lower(), label, int(match[2]), int(match[3]))

    return validate_eras(map(parse_label, labels))


def validate_eras(eras: Iterable[Era]) -> Eras:
    """Return the eras sorted by first year. Raise ValueError if there are none, or if any are empty or overlap."""
    sorted_eras = tuple(sorted(eras, key=lambda era: era.first_year))
    if not sorted_eras or any(era.last_year < era.first_year for era in sorted_eras):
        raise ValueError("There must be eras, and each must have at least one year")
    for earlier, later in pairwise(sorted_eras):
        if later.first_year <= earlier.last_year:
            raise ValueError(f"The eras {earlier.label!r} and {later.label!r} overlap")
    return sorted_eras


def get_warehouse_eras(snapshot: Snapshot) -> Eras:
    """Return the eras stored in the snapshot metadata, defaulting to `ERAS`."""
    return tuple(Era(*era) for era in snapshot.note(_ERAS_METADATA_KEY, ERAS))


def set_warehouse_eras(txn: Transaction, eras: Iterable[Era]) -> None:
    txn.set_note(_ERAS_METADATA_KEY, validate_eras(eras))
