"""Fault injection helpers for simulating job failures and application restarts."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner, method, when=lambda *args: True, damage=lambda *args: None):
    """Patch the method to call `damage` and raise if `when` matches; expect the block to fail."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        damage(*args)
        raise OSError("stopped by the test")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def unregister_tables(*namespaces):
    """Drop tables from the catalog but keep their files, simulating a local session restart."""
    for namespace in namespaces:
        for row in namespace.spark.sql(f"SHOW TABLES IN {namespace.name}").collect():
            namespace.spark.sql(f"DROP TABLE {namespace.qualified(row.tableName)}")


def delete_last_commit(checkpoint):
    """Delete a stream's latest checkpoint commit to simulate a crash just after a batch write."""
    commits_dir = Path(checkpoint.removeprefix("file:")) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
