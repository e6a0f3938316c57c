"""Stopping a job right after any one of its writes to a zone."""

import shutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

from lakeprep.sources import files, zones


class Interrupted(Exception):
    """The job was stopped on purpose."""


@contextmanager
def interrupted_after(monkeypatch, writes: int, torn: bool = False) -> Iterator[None]:
    """Raise ``Interrupted`` once that many marker files and zone writes have been completed.

    With ``torn``, a marker that is the last of them is left empty, as after a kill in mid-write.
    """
    done = count(1)

    def stopping(write):
        def wrapper(*args, **kwargs):
            write(*args, **kwargs)
            if next(done) == writes:
                if torn and write.__name__ == "write_marker":
                    write(*args[:2], "")
                raise Interrupted

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(files, "write_marker", stopping(files.write_marker))
        patch.setattr(zones, "_write", stopping(zones._write))
        yield


def iter_crash_recoveries(
    monkeypatch,
    folder: Path,
    prepare: Callable[[str], None],
    job: Callable[[str], None],
    torn: bool = False,
) -> Iterator[str]:
    """For each write of the job, a copy of the prepared folder where it stopped there and reran."""
    prepare(str(folder / "prepared"))
    for writes in count(1):
        path = str(shutil.copytree(folder / "prepared", folder / f"stopped-{writes}"))
        try:
            with interrupted_after(monkeypatch, writes, torn):
                job(path)
        except Interrupted:
            job(path)
            yield path
        else:
            assert writes > 1
            return
