"""Small raw exports in the layout of a data folder, built by tests."""

import datetime as dt

ROWS = "source_file string, sheet string, row_no long, cells array<string>"
REQUESTS = "context_id long, label string, target_class string, dimension string, value string"
SALES_HEADER = ["Transaction Date", "Transaction Hour", "COMBO Indicator", "Combo Item", "Item Class", "VISTA Item",
                "No of Items", "Sell Price EA"]
SESSION_HEADER = ["Session Date", "Session Hour", "Film", "Session Audio Language", "Genre", "Censor Rating", "Duration",
                  "Total Admits"]


def day(text):
    """``2024-01-31`` or a date as the exports write it."""
    return dt.date.fromisoformat(str(text)).strftime("%d.%m.%Y")


def sales_file(path, lines):
    """Sheet rows of one sales export; a line is (date cell, hour, class, product, units, price)."""
    rows = [["Inventory"], ["Site"], SALES_HEADER]
    rows += [[date, hour, None, None, item_class, product, units, price] for date, hour, item_class, product, units, price in lines]
    return [(path, "Inventory Trans", i, cells) for i, cells in enumerate(rows)]


def session_file(path, screenings):
    """Sheet rows of one schedule; a screening is (date cell, hour, language, genre, rating, runtime, admits)."""
    rows = [SESSION_HEADER]
    rows += [[date, str(hour), "FILM", language, genre, rating, f"{runtime} MIN", str(admits)]
             for date, hour, language, genre, rating, runtime, admits in screenings]
    return [(path, "Sheet1", i, cells) for i, cells in enumerate(rows)]


def write_folder(spark, folder, ledger=(), sessions=(), plan=(), requests=()):
    """Write the tables as Parquet and return the folder's path."""
    tables = {"ledger_rows": (ledger, ROWS), "session_rows": (sessions, ROWS), "plan_rows": (plan, ROWS),
              "context_requests": (requests, REQUESTS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
