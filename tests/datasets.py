"""Test datasets. The worked example and the dirty data injected into the samples are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom import recipe

FEEDS = (recipe.APPLICATION_FEED, recipe.BUREAU_CHANGES, recipe.BALANCE_UPDATES)
TABLES = (*recipe.SOURCE_TABLES, *FEEDS, recipe.CSV_RECORDS, recipe.RULES_TABLE)
TABLES += tuple(recipe.LATER_EXPORT_TABLES.values())

_HOT_IDS = {recipe.APPLICANT: 100001, recipe.CREDIT: 50000001}
_EDGE_CASE_VALUES = {
    pa.string(): [
        None,
        "",
        " ",
        "NA",
        "c",
        'a "b", c',
        "x\r\ny\nz\r",
        "\\",
        "é𝟘",
        "${spark}",
    ],
    pa.float64(): [None, float("nan"), 0.0, -0.0, -1.5, 1e-9, 3e12],
    pa.int64(): [None, 0, -1, 2],
}

WORKED_EXAMPLE = {
    recipe.TRAIN: """\
SK_ID_CURR,TARGET,CODE_GENDER,NAME_TYPE_SUITE,DAYS_EMPLOYED,AMT_INCOME_TOTAL,AMT_CREDIT,AMT_ANNUITY
1,1,M,"Spouse, partner",-100,100,10,
2,0,,,365243,200,,
3,,F,Family,,300,20,
2,1,U,,-50,1400,30,
4,0,XNA,,0,400,130,
""",
    recipe.TEST: """\
SK_ID_CURR,CODE_GENDER,DAYS_EMPLOYED,AMT_INCOME_TOTAL,AMT_CREDIT,AMT_ANNUITY
10,,365243,5000,500,9999
10,F,-1,1,1,1
,M,-2,,50,
,F,-3,2,2,2
0,F,-4,3,3,3
""",
    recipe.BUREAU: """\
SK_ID_BUREAU,SK_ID_CURR,CREDIT_ACTIVE,CREDIT_CURRENCY,AMT_DEBT
100,1,Active,currency 1,5.5
101,10,,currency 9,
102,2,Closed,,7.0
""",
    recipe.BALANCE: """\
SK_ID_BUREAU,MONTHS_BALANCE,STATUS
100,0,C
100,-1,0
100,-2,
101,0,c
101,0,6
999,0,5
""",
}


def write_worked_example(output_dir: Path) -> str:
    """Write four small CSV files whose expected results can be computed by hand."""
    output_dir.mkdir()
    for name, text in WORKED_EXAMPLE.items():
        (output_dir / f"{name}.csv").write_text(text)
    return str(output_dir)


def _inject_dirty_data(table: pa.Table, rng: random.Random) -> list[dict]:
    """Inject edge-case values, tied timestamps and hot keys that cover about a third of the rows.

    The leading ID column and ``received_at`` are guaranteed by the source and left unchanged.
    """
    # Duplicate messages must stay identical, so deduplicate here and add duplicates afterwards.
    rows = list({row[table.column_names[0]]: row for row in table.to_pylist()}.values())
    for field in list(table.schema)[1:]:
        if field.name == "received_at":
            continue
        edge_values = _EDGE_CASE_VALUES.get(field.type) or [
            None,
            *(row[field.name] for row in rows[:3]),
        ]
        for row in rows:
            if field.name in _HOT_IDS and rng.random() < 1 / 3:
                row[field.name] = _HOT_IDS[field.name]
            elif rng.random() < 0.08:
                row[field.name] = rng.choice(edge_values)
    return rows


def write_dirty_copy(source_dir: str, output_dir: Path) -> str:
    """Write a dirty, skewed, shuffled copy of the tables, split into three Parquet files each."""
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        skip_injection = name in (recipe.CSV_RECORDS, recipe.RULES_TABLE)
        rows = table.to_pylist() if skip_injection else _inject_dirty_data(table, rng)
        if name in FEEDS:
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def write_empty_copy(source_dir: str, output_dir: Path) -> str:
    """Write empty tables with the same schemas as the source tables."""
    for name in TABLES:
        schema = pq.read_table(f"{source_dir}/{name}.parquet").schema
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
