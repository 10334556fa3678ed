"""Parquet tables with atomic overwrite, append and upsert."""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.functions.times import to_epoch_days
from tickertone.operators.joins import stack, null_safe_anti_join
from tickertone.schemas import BOOLEAN, INT, LONG, conform_to_schema, struct
from tickertone.sources.location import Location

TABLE_KIND = "table"

# A row filter. If it keeps one version of a key, it must also keep all newer versions.
KeyFilter = Callable[[DataFrame], DataFrame]
# Maps each data directory to its active period partitions.
PeriodsByFolder = dict[str, list[int]]

PERIOD_DAYS = 32
# Reads slow down as writes accumulate, so a partition spread over this many directories is compacted.
COMPACTION_THRESHOLD = 16

_METADATA_SCHEMA = struct(_day=INT, _change_no=LONG, _withdrawn=BOOLEAN)
_PERIOD_PREFIX = "period="


class StoredTable:
    """A merge-on-read table stored at a :class:`Location`.

    A table with a ``key`` and a ``ts`` column, which the key must determine, is partitioned into periods of
    ``PERIOD_DAYS`` and sorted by date within each; other tables have a single partition. An upsert writes only
    the changed rows. Reads scan only the requested partitions, and merge by key only in those with changes.

    Every write accepts commit metadata as ``notes``, such as the last run or batch it contains. The metadata
    is committed atomically with the rows, so a job can resume exactly where it stopped.

    Rows are rebalanced by period before writing to minimize the file count. Callers whose rows were just
    shuffled, and so are already in well-sized partitions, pass ``rebalance=False`` to avoid a second shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str] = (),
        compact_after: int = COMPACTION_THRESHOLD,
        *,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.location = Location(spark, root)
        self._key = list(key)
        self._compact_after = compact_after
        self._rebalance = rebalance

    def exists(self) -> bool:
        """Return whether a DataFrame has ever been committed, even an empty one."""
        return self._state()["schema"] is not None

    def notes(self) -> dict:
        """Return the latest value of each commit metadata entry."""
        return self._state()["notes"]

    def read(
        self,
        days: Sequence[int] | None = None,
        only: KeyFilter = lambda rows: rows,
        from_day: int | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by epoch ``days``, an inclusive ``from_day`` and ``only``.

        Filters are applied before upserts are merged, so excluded rows are never shuffled.
        """
        state = self._state()
        periods, predicate = set(
            _count_folders_per_period(state["settled"] | state["changes"])
        ), F.lit(True)
        if days is not None:
            periods &= {day // PERIOD_DAYS for day in days}
            predicate &= F.expr(
                f"_day IN ({', '.join(map(str, days))})" if days else "false"
            )
        if from_day is not None:
            periods = {
                period for period in periods if period >= from_day // PERIOD_DAYS
            }
            predicate &= F.col("_day") >= from_day
        return self._resolved(state, periods, lambda rows: only(rows.filter(predicate)))

    def count(self) -> int:
        """Return the row count."""
        return self.read().count()

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the table with ``rows``."""
        state = self._state()
        self._commit(
            state,
            notes,
            schema=rows.schema.jsonValue(),
            settled=self._write(state, rows),
            changes={},
        )

    def append(self, rows: DataFrame, **notes) -> None:
        """Append rows. In a keyed table, their keys must never have been written before."""
        state = self._state()
        schema = _validate_schema(state, rows)
        self._commit(
            state,
            notes,
            schema=schema,
            settled=state["settled"] | self._write(state, rows),
        )
        self.compact(self._compact_after)

    def upsert(
        self, rows: DataFrame, withdrawn: DataFrame | None = None, **notes
    ) -> None:
        """Delete the keys in ``withdrawn``, then upsert ``rows``, which must be unique by key."""
        state = self._state()
        if not state["key"]:
            raise ValueError("An upsert needs a table with a key")
        if state["schema"] is None:
            self.replace(rows, **notes)
            return
        schema = _validate_schema(state, rows)
        change_no = F.lit(2 * state["version"]).cast("long")
        changes = rows.withColumns(
            {"_change_no": change_no + 1, "_withdrawn": F.lit(False)}
        )
        if withdrawn is not None:
            key_columns = [
                name for name in rows.columns if name in (*state["key"], "ts")
            ]
            tombstones = withdrawn.select(*key_columns).withColumns(
                {"_change_no": change_no, "_withdrawn": F.lit(True)}
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(
            state,
            notes,
            schema=schema,
            changes=state["changes"] | self._write(state, changes),
        )
        self.compact(self._compact_after)

    def annotate(self, **notes) -> None:
        """Commit metadata without changing any rows."""
        self._commit(self._state(), notes)

    def compact(self, min_folders: int = 2) -> None:
        """Compact only the partitions that span at least ``min_folders`` directories."""
        state = self._state()
        folder_counts = _count_folders_per_period(state["settled"] | state["changes"])
        if to_compact := {
            period
            for period, num_folders in folder_counts.items()
            if num_folders >= min_folders
        }:
            compacted = self._write(
                state, self._resolved(state, to_compact), rebalance=True
            )
            remaining = folder_counts.keys() - to_compact
            base = _prune_partitions(state["settled"], remaining)
            changes = _prune_partitions(state["changes"], remaining)
            self._commit(state, {}, settled=base | compacted, changes=changes)

    def _resolved(
        self, state: dict, periods: set[int], only: KeyFilter = lambda rows: rows
    ) -> DataFrame:
        if state["schema"] is None:
            raise FileNotFoundError(f"No table is stored at {self.location.root}")
        schema = StructType.fromJson(state["schema"])
        change_folders = _prune_partitions(state["changes"], periods)
        changed_periods = set(_count_folders_per_period(change_folders))
        rows = only(
            self._scan(
                _prune_partitions(state["settled"], periods - changed_periods), schema
            )
        )
        if change_folders:
            base, changes = (
                only(self._scan(folders, schema))
                for folders in (
                    _prune_partitions(state["settled"], changed_periods),
                    change_folders,
                )
            )
            latest = (
                _get_latest_changes(changes, state["key"])
                if len(change_folders) > 1
                else changes
            )
            rows = stack(
                [
                    rows,
                    null_safe_anti_join(base, changes, state["key"]),
                    latest.filter(~F.col("_withdrawn")),
                ]
            )
        return rows.select(*schema.names)

    def _state(self) -> dict:
        initial_state = {
            "kind": TABLE_KIND,
            "version": 0,
            "schema": None,
            "key": [],
            "settled": {},
            "changes": {},
            "notes": {},
        }
        state = self.location.current() or initial_state
        if state["kind"] != TABLE_KIND:
            raise ValueError(f"{self.location.root} does not hold a table")
        return state | {"key": self._key or state["key"]}

    def _commit(self, state: dict, notes: dict, **updates) -> None:
        self.location.commit(
            state | updates | {"notes": state["notes"] | notes}, after=state
        )

    def _write(
        self, state: dict, rows: DataFrame, *, rebalance: bool = False
    ) -> PeriodsByFolder:
        folder = self.location.new_folder()
        if not state["key"] or "ts" not in rows.columns:
            rows.write.parquet(
                self.location.path(f"{folder}/{_PERIOD_PREFIX}0"), compression="zstd"
            )
            return {folder: [0]}
        day = to_epoch_days(F.col("ts"))
        output_df = rows.withColumns(
            {"_day": day, "period": F.floor(day / PERIOD_DAYS)}
        )
        if rebalance or self._rebalance:
            # Rebalancing coalesces small partitions into one task and splits large ones across tasks.
            output_df = output_df.hint("rebalance", "period")
        sorted_df = output_df.sortWithinPartitions("period", "_day")
        sorted_df.write.partitionBy("period").parquet(
            self.location.path(folder), compression="zstd"
        )
        periods = [
            int(name.removeprefix(_PERIOD_PREFIX))
            for name in self.location.visible_names(folder)
        ]
        return {folder: periods} if periods else {}

    def _scan(self, folders: PeriodsByFolder, schema: StructType) -> DataFrame:
        stored_schema = StructType([*schema, *_METADATA_SCHEMA])
        partition_dirs = [
            f"{folder}/{_PERIOD_PREFIX}{period}"
            for folder, periods in folders.items()
            for period in periods
        ]
        if not partition_dirs:
            return conform_to_schema(
                self.spark.range(0).drop("id"), stored_schema
            ).limit(0)
        return self.spark.read.schema(stored_schema).parquet(
            *map(self.location.path, partition_dirs)
        )


def _count_folders_per_period(folders: PeriodsByFolder) -> Counter:
    return Counter(period for periods in folders.values() for period in periods)


def _prune_partitions(
    folders: PeriodsByFolder, selected_periods: set[int]
) -> PeriodsByFolder:
    return {
        folder: matched
        for folder, periods in folders.items()
        if (matched := sorted(selected_periods.intersection(periods)))
    }


def _get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change per key. A key has at most two changes per upsert, so window partitions are small."""
    row_num = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.col("_change_no").desc())
    )
    return changes.withColumn("_age", row_num).filter(F.col("_age") == 1).drop("_age")


def _validate_schema(state: dict, rows: DataFrame) -> dict:
    """Check that ``rows`` matches the table's column names and types, and return the schema to commit."""
    if state["schema"] is not None:
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(state["schema"])
        }
        if expected_types != dict(rows.dtypes):
            raise ValueError(
                f"The table has the columns {expected_types}, but the new rows have {dict(rows.dtypes)}"
            )
    return state["schema"] or rows.schema.jsonValue()
