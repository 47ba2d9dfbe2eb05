"""A small synthetic dataset of the edge cases that the tables' few constraints allow."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import EXPORTED_AT, DEFAULT_PURCHASE
from tillhouse import schemas
from tillhouse.functions.vocabulary import FREQUENCY_ORDINALS, SEASONS
from tillhouse.sources import dataset

SCHEMAS = {
    "raw_transactions": dataset.RAW_TRANSACTIONS,
    "purchase_feed": schemas.FEED,
    "export_records": dataset.EXPORT_RECORDS,
    "purchase_corrections": schemas.CORRECTIONS,
    "erasure_requests": schemas.ERASURE_REQUESTS,
    "stored_facts": dataset.STORED_FACTS,
    "stored_customers": dataset.STORED_CUSTOMERS,
    "stored_products": schemas.DIM_PRODUCT,
    "stored_locations": dataset.STORED_LOCATIONS,
    "stored_seasons": schemas.DIM_SEASON,
}

_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t",
    "Unknown",
    "a|b/c",
    'say "hi",\nbye',
    "ШАРФ 限定",
    "x" * 2000,
]
_FLAGS = ["Yes", "No", " yes\N{NO-BREAK SPACE}", "NO\t"] * 12 + ["Y", "", None]
_CUSTOMERS = [2**62, -(2**62), 0, -1, *range(2**33, 2**33 + 50)]
_CHOICES = {
    "customer_id": _CUSTOMERS + [7] * 27,
    "age": [None, -1, 25, 26, 50, 51, 2**40],
    "gender": ["Male", "female ", None, ""],
    "item_purchased": ["Scarf", "t-shirt", "MEN'S HAT", "Tie"] * 5 + _EDGE_CASE_TEXTS,
    "category": ["Clothing", "accessories"] * 12 + _EDGE_CASE_TEXTS,
    "purchase_amount_usd": [0, -40, 2**35, *range(5, 200)],
    "location": ["Ohio", "new york", "UTAH", "Texas", "Guam"] * 4 + _EDGE_CASE_TEXTS,
    "season": [*SEASONS, "fall ", "Autumn", None],
    "review_rating": [None, math.nan, 1.0, 3.3, 3.4, 4.1, math.pi, 5.0],
    "previous_purchases": range(-3, 98),
    "frequency_of_purchases": [*FREQUENCY_ORDINALS, "bi-weekly", "Daily", None, None],
    **dict.fromkeys(schemas.FLAG_COLUMNS, _FLAGS),
    **dict.fromkeys(
        ["size", "color", "shipping_type", "payment_method"],
        ["XL"] * 4 + _EDGE_CASE_TEXTS,
    ),
}


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table of a dataset as Parquet. Tables missing from ``tables`` are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate unordered rows for each table, with a third of purchases skewed to one customer."""
    rng = random.Random(seed)

    def generate_rows(choices: dict, id_column: str, ids: range) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()} for _ in ids
        ]
        with_duplicates = rows[:-3] + rows[:1] * 3
        shuffled_ids = rng.sample(ids, len(ids))
        return [
            row | {id_column: i}
            for row, i in zip(with_duplicates, shuffled_ids, strict=True)
        ]

    unrated_purchase = DEFAULT_PURCHASE | {
        "category": "Gift Cards",
        "review_rating": None,
    }
    times = [None, *(EXPORTED_AT - timedelta(hours=hours) for hours in range(-2, 400))]
    feed_choices = {
        "batch_id": [-3, 0, 1, 8],
        "exported_at": [EXPORTED_AT],
        "purchased_at": times,
    }
    feed = generate_rows(
        _CHOICES | feed_choices | {"customer_id": [*_CHOICES["customer_id"], 8, 9]},
        "row_id",
        range(990, 1290),
    )
    foreign_keys = [None, 99, *range(-2, 10)]
    nullable_flags = [True, False, None]
    stored_choices = {
        "age": [None, 20, 60],
        "previous_purchases": [None, 3],
        "purchase_amount_usd": [None, 0, 2**31 - 1, *range(-5, 20)],
        "review_rating": [None, *map(Decimal, ["1.0", "2.9", "3.0", "4.5"])],
        "customer_id": [None, 7, 7, 0, 2**62],
        "item_purchased": [None, "Scarf", "scarf", "T-Shirt", ""],
        "category": [None, "Clothing", "Clothing", "Unknown"],
        "state": [None, "Ohio", "Ohio ", "Utah", "Guam"],
        "season_name": SEASONS,
        "sort_order": [1, 2, 3],
        **dict.fromkeys(schemas.FLAG_COLUMNS, nullable_flags),
        **dict.fromkeys(schemas.FACT_KEYS, foreign_keys),
    }
    star_tables = {
        name: generate_rows(
            _CHOICES | stored_choices,
            schema.names[0],
            range(-2, 400 if name == "stored_facts" else 11),
        )
        for name, schema in SCHEMAS.items()
        if name.startswith("stored_")
    }
    correction_choices = {
        name: _CHOICES[name] + [None] * 40 for name in schemas.CORRECTABLE_COLUMNS
    }
    correction_choices["row_id"] = [None, 2**62, *range(-200, 1000, 2)]
    return star_tables | {
        "raw_transactions": [
            *generate_rows(_CHOICES, "row_id", range(-200, 1000, 2)),
            unrated_purchase | {"row_id": 2**62},
        ],
        "purchase_feed": feed + feed[:20] + feed[:1] * 150,
        "export_records": _generate_export_records(
            rng, generate_rows(_CHOICES, "row_id", range(300))
        ),
        "purchase_corrections": generate_rows(
            correction_choices, "correction_id", range(1500)
        ),
        "erasure_requests": generate_rows(
            {"customer_id": [None, 5, 7, 0, 2**62]}, "request_id", range(30)
        ),
    }


def _generate_export_records(rng: random.Random, purchases: list[dict]) -> list[dict]:
    def to_csv_line(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    files = {"blank.csv": ["", "  "]}
    for index, name in enumerate(["b.csv", "_É 1%.csv", "a", "long.csv"]):
        headers = rng.sample(list(schemas.EXPORT_HEADERS), 18)
        records = (
            [row[schemas.EXPORT_HEADERS[h][0]] for h in headers]
            for row in purchases[index::4]
        )
        files[name] = [
            "",
            to_csv_line([*headers, "Age"]),
            *map(to_csv_line, records),
            " ",
        ]
    files["long.csv"].append("," * 19)
    file_lines = [(name, text) for name, lines in files.items() for text in lines]
    rows = [
        {"record_id": i * i - 9, "file_name": n, "csv_text": t}
        for i, (n, t) in enumerate(file_lines)
    ]
    return rng.sample(rows, len(rows))
