"""Per-source configuration for the layer jobs, and the names of the tables they maintain."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from smeltery.operators.quality import Rule
from smeltery.sources.lake import BAD_RECORDS, VIOLATIONS, bronze_table_name


@dataclass(frozen=True)
class Refinement:
    """Bronze-to-gold pipeline configuration for the source ``name``.

    Silver is deduplicated on ``keys``, keeping the entire row that sorts highest by ``order_by``,
    whose first column is the row's timestamp. It is range-partitioned on the first key if that key
    is an integer, and hash-partitioned otherwise. Rows that fail ``rules`` are quarantined but
    remain eligible for silver unless ``cleansed`` is set, which also applies ``normalize`` before
    validation. Gold aggregates silver by ``groups``, with the row count as ``count_name`` and the
    sum of each SQL expression in ``sums``.
    """

    name: str
    keys: Sequence[str]
    order_by: Sequence[str]
    rules: Sequence[Rule] = ()
    groups: Sequence[str] = ()
    count_name: str = "row_count"
    sums: Mapping[str, str] = field(default_factory=dict)
    cleansed: bool = False
    normalize: Callable[[DataFrame], DataFrame] | None = None

    def as_checked(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for validation by applying ``normalize``, if any, in a cleansed build."""
        return self.normalize(df) if self.cleansed and self.normalize else df

    @property
    def bronze(self) -> str:
        """Name of the bronze table, which holds all ingested versions."""
        return bronze_table_name(self.name)

    @property
    def silver(self) -> str:
        """Name of the silver table, which holds the current row per key."""
        return f"silver/{self.name}"

    @property
    def bad_records(self) -> str:
        """Name of the quarantine table."""
        return (
            BAD_RECORDS
            if self.name == "customers"
            else f"silver/{self.name}_bad_records"
        )

    @property
    def violations(self) -> str:
        """Name of the data quality violation log."""
        return (
            VIOLATIONS
            if self.name == "customers"
            else f"logs/{self.name}_dq_violations"
        )

    @property
    def feed_winners(self) -> str:
        """Name of the table holding the latest merged change per key, including deletes."""
        return f"silver/{self.name}_feed_winners"

    @property
    def changes(self) -> str:
        """Name of the table holding before and after images of silver rows for each merge."""
        return f"silver/{self.name}_changes"

    @property
    def gold(self) -> str:
        """Name of the gold summary table."""
        return f"gold/{self.name}_summary"

    @property
    def movements(self) -> str:
        """Name of the table holding per-group deltas from the latest gold update."""
        return f"logs/{self.name}_movements"

    def progress(self, layer: str) -> str:
        """Return the name of the control table that tracks progress for 'silver' or 'gold'."""
        return f"control/{self.name}_{layer}_progress"
