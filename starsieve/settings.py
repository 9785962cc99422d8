"""Size limits that control how work is distributed across tasks.

Each is a Spark config that can be overridden with ``--conf`` or ``spark.conf.set``. Operators never
drop rows to stay within a limit.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame


class ConfigLimit(NamedTuple):
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of ``df``, or the default if unset."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum table size for a broadcast join.
BROADCAST_BYTES = ConfigLimit("spark.starsieve.broadcastBytes", 64 << 20)

# Maximum size of a set of centers or network weights. Loading a larger model raises an error.
MODEL_BYTES = ConfigLimit("spark.starsieve.modelBytes", 256 << 20)

# Maximum candidate pairs per cell in a tolerance join. Larger cells are split.
CELL_PAIRS = ConfigLimit("spark.starsieve.cellPairs", 1 << 22)

# Rows per processing block: a block of a split cell, a chunk of lines or a packed matrix.
BLOCK_ROWS = ConfigLimit("spark.starsieve.blockRows", 1 << 14)

# Maximum graph edges, gap cells or training rows held in memory by a single task.
TASK_ROWS = ConfigLimit("spark.starsieve.taskRows", 1 << 20)

# Maximum rows per file in a key-sorted table.
FILE_ROWS = ConfigLimit("spark.starsieve.fileRows", 1 << 19)

# Maximum keys collected for a lookup in a key-sorted table. Above this, nearby keys are merged into ranges.
MAX_LOOKUP_KEYS = ConfigLimit("spark.starsieve.touchedKeys", 1 << 18)

# Side length, in cells, of the square tiles that grids are partitioned into.
TILE_SIZE = ConfigLimit("spark.starsieve.tileSide", 256)

# Number of state store partitions for a new stream, unless the session sets spark.sql.shuffle.partitions.
# The number is fixed once the stream has started.
STATE_PARTITIONS = ConfigLimit("spark.starsieve.statePartitions", 32)
