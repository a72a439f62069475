"""Append-oriented tables whose write cost depends on the batch size, not the table size.

Each batch is reduced and appended as a *layer* of new files. Reads merge the layers into one row
per key (merge-on-read). A partition's newest layers are compacted once there are enough of them and
their total size is at least twice that of the oldest among them. This keeps the layer count low,
and a row is only rewritten when its layer can double in size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from crowdgauge.shuffles import repartition_by_hash
from crowdgauge.sources.commits import DataFile, Partition
from crowdgauge.sources.store import PartitionedTable, WritableRows

MIN_LAYERS_TO_COMPACT = 16


@dataclass(frozen=True, eq=False)
class LayeredTable:
    """A merge-on-read table that `resolve` reduces to one row per key within each partition.

    `resolve` must be associative: resolving a subset first, then that result with the remaining
    rows, must give the same output. Set `unique_in_layer` only if every added batch is already
    resolved, with one row per key of `table`.
    """

    table: PartitionedTable
    resolve: Callable[[DataFrame], DataFrame]
    unique_in_layer: bool = False

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Return the resolved rows of the given partitions, or of all partitions by default."""
        if not self.unique_in_layer:
            return self.resolve(self.table.read(partitions))
        files = self.table.files(partitions)
        scan = self.table.scan
        layer_counts = Counter(
            partition for partition, _ in {(f.partition, f.layer) for f in files}
        )
        merged_df = self._resolved(
            scan([file for file in files if layer_counts[file.partition] > 1])
        )
        single_layer_df = scan(
            [file for file in files if layer_counts[file.partition] == 1]
        )
        return merged_df.unionByName(single_layer_df.select(*merged_df.columns))

    def near(self, keys_df: DataFrame, bucket: Column) -> DataFrame:
        """Return the resolved rows of a `PartitionedTable.near` lookup."""
        return self._resolved(self.table.near(keys_df, bucket))

    def of_places(self, places_df: DataFrame | None) -> DataFrame:
        """Return the resolved rows for exactly the places in `places_df`, or all rows if None."""
        if places_df is None:
            return self.read()
        return self._resolved(
            self.table.of_places(places_df).join(places_df, "place_id", "left_semi")
        )

    def add(self, rows: WritableRows, change_id: str | None = None) -> list[DataFile]:
        """Append `rows`, at most once per `change_id`, and compact any eligible layers.

        Returns the files that contain only the new rows. They remain readable after compaction.
        """
        table = self.table
        if table.store.has_change(change_id):
            return []
        with table.store.change(change_id):
            changed_partitions = table.append(rows)
            files = table.files(changed_partitions)
            if to_compact := [
                file
                for partition in changed_partitions
                for file in _select_files_to_compact(table.files([partition]))
            ]:
                table.replace(to_compact, self._resolved(table.scan(to_compact)))
        return [file for file in files if file.layer == files[-1].layer]

    def _resolved(self, df: DataFrame) -> DataFrame:
        """Apply `resolve`, shuffling first if keys are unique within each layer.

        In that case, map-side aggregation would only consume memory.
        """
        return self.resolve(
            repartition_by_hash(df, *self.table.key) if self.unique_in_layer else df
        )


def _select_files_to_compact(files: Sequence[DataFile]) -> list[DataFile]:
    """Return the files in the longest run of a partition's newest layers due for compaction."""
    layer_sizes = Counter()
    for file in files:
        layer_sizes[file.layer] += file.size
    for oldest_layer in list(layer_sizes):
        if layer_sizes.total() >= 2 * layer_sizes[oldest_layer]:
            break
        del layer_sizes[oldest_layer]
    return (
        [file for file in files if file.layer in layer_sizes]
        if len(layer_sizes) >= MIN_LAYERS_TO_COMPACT
        else []
    )
