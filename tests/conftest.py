from tests.support.fixtures import (
    awkward_dir,
    comparisons,
    data_dir,
    spark,
    spread_out,
    tables,
)

__all__ = ["awkward_dir", "comparisons", "data_dir", "spark", "spread_out", "tables"]
