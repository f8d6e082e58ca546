from datetime import datetime
from pathlib import Path

import pyarrow as pa

from tarnhouse.queries import documents
from tarnhouse.sources.folder_files import ScratchFiles, _read_file_batches, write_files
from tarnhouse.storage.scratch import WorkingFolder
from tarnhouse.streaming.documents import sync_folder
from tests.support.checks import rows
from tests.support.pdfs import make_pdf
from tests.support.tables import make_df


def get_file_mtimes(uri):
    root = Path(uri.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file()
    }


def test_small_files_are_batched_and_large_file_flushes_batch(tmp_path):
    contents = {f"{size}.gz": b"x" * size for size in range(50)} | {
        "large": bytes(5 << 20),
        "last": b"y",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    batches = list(
        _read_file_batches(
            f"file:{tmp_path}", [pa.record_batch({"file_path": [*contents, "gone"]})]
        )
    )

    assert [len(batch) for batch in batches] == [51, 2]
    actual = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert actual == [*contents.items(), ("gone", None)]


def test_tasks_delete_scratch_files_before_folder_cleanup(spark, monkeypatch):
    original_exit = WorkingFolder.__exit__
    remaining_files = {}

    def exit_spy(folder, *exc_info):
        remaining_files[folder.uri] = get_file_mtimes(folder.uri)
        original_exit(folder, *exc_info)

    monkeypatch.setattr(WorkingFolder, "__exit__", exit_spy)
    files_df = spark.range(20).selectExpr(
        "concat(id % 3, '/.', id) AS file_path", "binary('') AS file_bytes"
    )
    with ScratchFiles(spark, "files") as folder:
        write_files(files_df, folder.uri)
        assert len(get_file_mtimes(folder.uri)) == 20

    assert remaining_files[folder.uri] == {} and not folder.exists()


def test_only_changed_files_are_rewritten_between_syncs(spark, tmp_path, monkeypatch):
    created_at = datetime(2019, 1, 1)
    changed_at = datetime(2020, 1, 1)
    old_pdf = make_pdf(["old"])
    new_pdf = make_pdf(["new"])
    changes = [
        *(
            (name, created_at, old_pdf)
            for name in ("_kept é.pdf", "edited.pdf", "removed.pdf", "a/in.pdf", "b")
        ),
        *((name, changed_at, None) for name in ("removed.pdf", "a/in.pdf", "b")),
        *((name, changed_at, new_pdf) for name in ("edited.pdf", "a", "b/in.pdf")),
        ("undated.pdf", None, new_pdf),
    ]
    changes_df = make_df(
        spark, "stage_files", [(i, *change) for i, change in enumerate(changes)]
    )
    changes_df.write.parquet(str(tmp_path / "stage_files.parquet"))
    make_df(spark, "claims", []).write.parquet(str(tmp_path / "claims.parquet"))
    mtimes_by_run = []

    def sync_spy(house, folder, claims):
        mtimes_by_run.append(get_file_mtimes(folder))
        return sync_folder(house, folder, claims)

    monkeypatch.setattr(documents, "sync_folder", sync_spy)
    files_df = documents.document_folder_sync(spark, str(tmp_path))

    assert rows(files_df.filter("run_no = 2"), "file_path", "doc_text") == [
        ("_kept é.pdf", "old"),
        ("a", None),
        ("b/in.pdf", "new"),
        ("edited.pdf", "new"),
        ("undated.pdf", "new"),
    ]
    assert [
        name for name, _ in mtimes_by_run[0].items() & mtimes_by_run[1].items()
    ] == ["_kept é.pdf"]
