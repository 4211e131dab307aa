"""Versioned tables, published atomically so that readers never see partial writes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from chaintally.functions.times import as_date
from chaintally.sources.files import read_table, replace_table
from chaintally.sources.folders import Folder

_ORIGIN_FILE = "_ORIGIN"
_VOIDED_TABLE = "voided"


class MissingSnapshotError(LookupError):
    """Raised when a requested snapshot has not been published."""


@dataclass(frozen=True)
class Origin:
    """Provenance metadata for a snapshot, propagated by each daily run and repair.

    A snapshot is built from the logs, excluding the ``voided`` transactions. If ``opened_on`` is
    set, it started from the opening snapshot for that date and covers the logs from then on.
    ``fed_by_records`` means it also includes exported records, which may not be in the logs.
    """

    opened_on: date | None = None
    voided: DataFrame | None = None
    fed_by_records: bool = False

    @classmethod
    def of(cls, snapshot: Folder) -> "Origin":
        """Read a snapshot's provenance, defaulting to logs only if none was recorded."""
        metadata = snapshot.read_note(_ORIGIN_FILE) or {}
        opened_on = metadata.get("opened_on")
        voided = None
        if metadata.get("has_voided"):
            voided = read_table(snapshot / _VOIDED_TABLE, "transaction_hash string")
        return cls(
            opened_on and as_date(opened_on),
            voided,
            metadata.get("fed_by_records", False),
        )

    def write(self, draft: Folder) -> None:
        """Write this provenance metadata to a draft snapshot."""
        if self.voided is not None:
            replace_table(self.voided, draft / _VOIDED_TABLE)
        metadata = {
            "opened_on": self.opened_on and str(self.opened_on),
            "has_voided": self.voided is not None,
            "fed_by_records": self.fed_by_records,
        }
        draft.write_note(_ORIGIN_FILE, metadata)


class VersionedOutput:
    """An output with numbered versions. Readers see the latest published version.

    A run writes to the draft folder and then publishes it. If it fails first, the next run reuses
    and overwrites the same draft, so partial output neither blocks retries nor accumulates.
    Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def _version(self, version: int) -> Folder:
        return self._folder / f"version={version}"

    def _newest(self) -> int:
        versions = sorted(map(int, self._folder.suffixes("version=")), reverse=True)
        return next(
            (version for version in versions if self._version(version).is_published()),
            0,
        )

    def has_published(self) -> bool:
        """Return whether any version is published."""
        return self._newest() > 0

    def published(self) -> Folder:
        """Return the folder of the latest published version."""
        latest_version = self._newest()
        if not latest_version:
            raise MissingSnapshotError(f"nothing is published in {self._folder.path}")
        return self._version(latest_version)

    def draft(self) -> Folder:
        """Return the draft folder for the next version."""
        return self._version(self._newest() + 1)


class SnapshotStore:
    """A store of versioned snapshots by run date. Published snapshots track completed runs."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def _versions(self, as_of: date) -> VersionedOutput:
        return VersionedOutput(self._folder / f"as_of={as_of}")

    def has(self, as_of: date) -> bool:
        """Return whether a snapshot is published for the given date."""
        return self._versions(as_of).has_published()

    def dates(self) -> list[date]:
        """Return the dates of all published snapshots in ascending order."""
        partition_dates = map(date.fromisoformat, self._folder.suffixes("as_of="))
        return sorted(filter(self.has, partition_dates))

    def latest_date(self) -> date:
        """Return the date of the latest published snapshot."""
        dates = self.dates()
        if not dates:
            raise MissingSnapshotError(
                f"no snapshot is published in {self._folder.path}"
            )
        return dates[-1]

    def published(self, as_of: date) -> Folder:
        """Return the folder containing the published snapshot's tables for the given date."""
        return self._versions(as_of).published()

    def draft(self, as_of: date) -> Folder:
        """Return the draft folder for the next version of the given date's snapshot."""
        return self._versions(as_of).draft()


def publish_table(df: DataFrame, draft: Folder, name: str) -> DataFrame:
    """Write a draft's final table, publish the draft and return the saved table."""
    saved_df = replace_table(df, draft / name)
    draft.publish()
    return saved_df
