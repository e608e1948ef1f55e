"""Versioned folders whose contents can be replaced without deleting any files.

Each version is a numbered subfolder, and readers use the latest completed one. A run that fails midway
therefore leaves the previous version intact. Superseded versions are left to a retention job.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from voltmart.sources.files import Location

_VERSION_PATTERN = re.compile(r"version-(\d{6})")
_FINISHED_MARKER = "_FINISHED"


@contextmanager
def next_version(folder: Location) -> Iterator[Location]:
    """Yield a new subfolder to write to. It becomes the current version when the block exits without an error."""
    latest_number = max((int(match[1]) for match in _list_versions(folder)), default=0)
    version = folder / f"version-{latest_number + 1:06d}"
    yield version
    (version / _FINISHED_MARKER).create_text("")


def get_current_version(folder: Location) -> Location:
    """Return the latest completed version, or the folder itself if there is none."""
    newest_first = (folder / match[0] for match in reversed(_list_versions(folder)))
    return next(
        (version for version in newest_first if (version / _FINISHED_MARKER).exists()),
        folder,
    )


def _list_versions(folder: Location) -> list[re.Match]:
    return [
        match
        for name in folder.names("version-*")
        if (match := _VERSION_PATTERN.fullmatch(name))
    ]
