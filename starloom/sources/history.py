"""Table version history. One manifest per version lists its directories, stored with the data to outlive a catalog."""

import json
import re
from bisect import bisect_left
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starloom.sources.files import Location


@dataclass(frozen=True)
class Contents:
    """The Parquet file locations for one version of a table.

    A partitioned table maps each value of its integer partition column, as Spark formats it in directory names, to a
    directory. Unchanged partitions keep pointing to the directories of earlier versions. If `keys` is set, partitions
    are change batches, and each key's current rows come from the latest batch containing that key.
    """

    schema: StructType
    folder: str
    partition_by: str | None = None
    partitions: dict[str, str] = field(default_factory=dict)
    keys: tuple[str, ...] = ()

    @property
    def data_folders(self) -> list[str]:
        return list(self.partitions.values()) if self.partition_by else [self.folder]

    @property
    def batches(self) -> list[int]:
        return sorted(map(int, self.partitions))

    def extends(self, previous: "Contents") -> bool:
        """Return whether this version contains every partition of `previous`, unchanged."""
        return previous.partitions.items() <= self.partitions.items()


@dataclass(frozen=True)
class Version:
    """The contents of one or more tables committed together, keyed by table name."""

    tables: dict[str, Contents]
    label: str | None = None


class History:
    """The version log stored in a directory, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def latest(self) -> Version | None:
        if not (version_count := self._count()):
            return None
        manifest = json.loads(self._file(version_count).read_text())
        return Version(
            {
                name: _deserialize_contents(entry)
                for name, entry in manifest["tables"].items()
            },
            manifest["label"],
        )

    def add(self, version: Version) -> None:
        """Atomically commit `version` as the latest version."""
        tables = {
            name: _serialize_contents(contents)
            for name, contents in version.tables.items()
        }
        self._file(self._count() + 1).create_text(
            json.dumps({"tables": tables, "label": version.label})
        )

    def _count(self) -> int:
        """Count versions by exponential search rather than listing them, since a stream adds one per batch."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._file(n).exists(),
        )

    def _file(self, version_number: int) -> Location:
        return Location(
            self._spark, f"{self._folder}/_versions/{version_number:010}.json"
        )


def _serialize_contents(contents: Contents) -> dict:
    """Serialize `contents`, run-length encoding consecutive partitions whose paths differ only by partition number.

    This keeps a streaming table's manifest from growing with each batch.
    """
    runs = []
    for number in sorted(
        int(value) for value in contents.partitions if value.isdigit()
    ):
        path_parts = re.split(
            rf"(?:(?<==)|(?<==w-)){number}(?=/|$)", contents.partitions[str(number)]
        )
        if runs and (runs[-1]["stop"], runs[-1]["around"]) == (number, path_parts):
            runs[-1]["stop"] += 1
        else:
            runs.append({"start": number, "stop": number + 1, "around": path_parts})
    other_partitions = {
        value: folder
        for value, folder in contents.partitions.items()
        if not value.isdigit()
    }
    return {
        **vars(contents),
        "schema": contents.schema.jsonValue(),
        "partitions": other_partitions,
        "runs": runs,
    }


def _deserialize_contents(entry: dict) -> Contents:
    decoded_partitions = {
        str(n): str(n).join(run["around"])
        for run in entry["runs"]
        for n in range(run["start"], run["stop"])
    }
    schema = StructType.fromJson(entry["schema"])
    partitions = entry["partitions"] | decoded_partitions
    return Contents(
        schema, entry["folder"], entry["partition_by"], partitions, tuple(entry["keys"])
    )
