"""Holdings validation of a table without a faulty line."""

import os
import tempfile
from cohortrank.plans.reports import holdings_validation


def test_clean_holdings_have_zero_counts(spark, sf01):
    folder = tempfile.mkdtemp()
    columns = spark.read.parquet(os.path.join(sf01, "fund_positions.parquet")).columns
    line = dict.fromkeys(columns, "x") | {"VL_MERC_POS_FINAL": "1", "VL_PATRIM_LIQ": "5", "QT_POS_FINAL": "1", "VL_CUSTO_POS_FINAL": "1",
                                          "DT_COMPTC": "2025-03-31", "period": "202503", "reference_date": "2025-04-10"}
    spark.createDataFrame([tuple(line[c] for c in columns)], ", ".join(f"{c} string" for c in columns)).write.parquet(os.path.join(folder, "fund_positions.parquet"))
    (row,) = holdings_validation(spark, folder).collect()
    assert row["period"] == "202503" and sorted(v for v in row.asDict().values() if not isinstance(v, str)) == [0] * (len(row) - 2) + [1]
