"""The ingested sales table is right for whoever reads its folder, also after files change."""

from exports import sales_file, write_folder
from marquee.plans.jobs import ingest_sales_ledger_job
from marquee.plans.workspace import Workspace

NAME = "Inventory Transaction Data"


def test_changed_files_replace_their_lines(spark, tmp_path):
    def ingest(files):
        rows = [row for path, dates in files.items()
                for row in sales_file(path, [(date, "12", "POPCORN", "BOX", "1", "5") for date in dates])]
        Workspace.forget()
        got = ingest_sales_ledger_job(spark, write_folder(spark, tmp_path / "data", rows), str(tmp_path / "out")).collect()
        folder = spark.read.parquet(str(tmp_path / "out/clean_sales")).collect()
        key = lambda r: (r.source_file.split()[-1], r.row_no, r.folder, r.year)
        assert sorted(map(key, got)) == sorted(map(key, folder))
        return sorted(map(key, got))

    first = {f"train/site_001/{NAME} 2023.xlsx": ["31.12.2022", "01.02.2023"], f"holdout/site_001/{NAME} Jan 2025.xlsx": ["30.12.2024", "02.01.2025"]}
    both = [("2023.xlsx", 3, "train", 2022), ("2023.xlsx", 4, "train", 2023), ("2025.xlsx", 3, "holdout", 2024), ("2025.xlsx", 4, "holdout", 2025)]
    assert ingest(first) == both
    assert ingest(first) == both
    written = {f: f.stat().st_mtime_ns for f in (tmp_path / "out/clean_sales").rglob("*.parquet")}
    changed = first | {f"train/site_001/{NAME} 2023.xlsx": ["01.03.2023", "02.03.2023", "03.03.2023"]}
    assert ingest(changed) == [("2023.xlsx", n, "train", 2023) for n in (3, 4, 5)] + both[2:]
    assert all(f.stat().st_mtime_ns == time for f, time in written.items() if "folder=holdout" in str(f))
    assert ingest(changed | {f"train/site_001/{NAME} 2023.xlsx": []}) == both[2:]


def test_no_files(spark, tmp_path):
    data = write_folder(spark, tmp_path / "data")
    assert ingest_sales_ledger_job(spark, data, str(tmp_path / "out")).collect() == []
