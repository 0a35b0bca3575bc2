"""Listing a folder tree: every visible file at any depth, found by tasks and not one by one on the driver."""

from __future__ import annotations

from tessera.plans import documents


def test_list_files_in_tasks(spark, tmp_path, monkeypatch):
    files = {"top.txt": 3, "a/one.md": 0, "a/b/two.CSV": 5, "_kept/three.txt": 1, "a/.hidden": 4, "a/_skipped": 2, "a b/ü.txt": 7}
    for name, size in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    (tmp_path / "empty").mkdir()
    made = []
    create = type(spark).createDataFrame
    monkeypatch.setattr(type(spark), "createDataFrame", lambda self, rows, *rest, **more: made.extend(rows) or create(self, rows, *rest, **more))
    got = {r.path: (r.folder, r.name, r.bytes) for r in documents.list_files(spark, str(tmp_path)).collect()}
    wanted = {p: n for p, n in files.items() if p not in ("a/.hidden", "a/_skipped")}
    assert got == {p: (p.rpartition("/")[0], p.rpartition("/")[2], n) for p, n in wanted.items()}
    assert {folder for _, folder in made} == {"", "a", "a/b", "_kept", "a b", "empty"}  # the driver handles folders only
