"""Running a user-supplied batch program on each partition of records.

Some classifiers exist only as a command-line program that reads a file of
records and writes a file of results. ``run_external`` gives each Spark
task such a run: the task streams its partition into an input file, runs
the program once with an argument list (never a shell string), and streams
the output file and optional logs back as rows.

Safety:

* every task attempt works in its own new folder, so retries and
  concurrent runs never collide, and it removes only that folder;
* a non-zero exit fails the task (and so the job, after Spark's retries);
* an empty partition starts no program;
* records pass through Arrow batches; nothing is collected on the driver.
"""

from __future__ import annotations

import os
import shutil
import subprocess
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Options every run gets unless the caller overrides them.
DEFAULT_OPTIONS = {
    "input_header": "off",
    "schedule": "off",
    "input_date_format": "yyyy-MM-dd",
}

RUN_SCHEMA = "partition_id int, kind string, value string"

# Kinds of rows a run returns.
RECORD = "record"
ERROR_LOG = "error"
EDIT_LOG = "edit"
FAILED_RUN = "failed_run"
QUARANTINED = "quarantined"
REASON_MARK = "\x1e"  # parts a quarantined record from the errors it caused


def program_arguments(command: list[str], options: dict[str, str]) -> list[str]:
    """The argument list: the command, then ``-key value`` per option."""
    args = list(command)
    for key, val in options.items():
        args += [f"-{key}", str(val)]
    return args


def run_options(
    input_file: str,
    output_file: str,
    error_log: str | None,
    edit_log: str | None,
    options: dict[str, str] | None,
) -> dict[str, str]:
    """Defaults, then the file locations of this run, then the caller's options."""
    merged = dict(DEFAULT_OPTIONS)
    merged["input"] = input_file
    merged["upload"] = output_file
    if error_log:
        merged["error_log"] = error_log
    if edit_log:
        merged["edit_log"] = edit_log
    merged.update(options or {})
    return merged


def _local_folder(path: str) -> str:
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    if "://" in path:
        raise ValueError(
            f"the program needs a mounted folder on every executor, not {path!r}; "
            "pass scratch_root"
        )
    return path


def run_external(
    records: DataFrame,
    command: list[str],
    scratch_root: str,
    options: dict[str, str] | None = None,
    value: str = "value",
    logs: bool = True,
    keep_files: bool = False,
    encoding: str = "ascii",
    output_encoding: str = "utf-8",
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Run ``command`` once per non-empty partition of ``records[value]``.

    Returns ``(partition_id, kind, value)`` rows: ``record`` for each output
    line, and with ``logs`` the lines of the per-partition ``error`` and
    ``edit`` logs when the program wrote them. ``scratch_root`` must be a
    folder mounted on every executor; each task attempt makes a new folder
    under it and removes it afterwards unless ``keep_files``. Characters
    the ``encoding`` cannot hold are written as '?'; output is read as
    ``output_encoding``. A program that fails fails the task, with the ends
    of its error stream and error log in the message.
    """
    root = _local_folder(scratch_root)
    col = records.select(value)

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pid, work = _attempt_folder(root)
        try:
            in_path = os.path.join(work, "input.txt")
            written = _write_input(in_path, _lines(batches), encoding)
            if written == 0:
                return
            run = _run_once(command, options, work, in_path, logs, timeout_seconds)
            if run.status:
                raise RuntimeError(f"{command[0]} ended with status {run.status} on partition {pid}: {run.errors}")
            yield from _run_rows(pid, run, output_encoding)
        finally:
            if not keep_files:
                shutil.rmtree(work, ignore_errors=True)

    return col.mapInArrow(run_partition, RUN_SCHEMA)


def run_isolating(
    records: DataFrame,
    command: list[str],
    scratch_root: str,
    options: dict[str, str] | None = None,
    value: str = "value",
    encoding: str = "ascii",
    output_encoding: str = "utf-8",
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Run ``command`` like ``run_external``, but set aside the records that stop it.

    When a run fails, its answers are void; its records are halved and both
    halves run again, until a record fails alone. One bad record among n thus
    costs about 2 log n further runs. Beside the rows of ``run_external``
    there is a ``quarantined`` row for each record that fails alone (see
    ``quarantined_records``), and a ``failed_run`` row with the errors of every
    failed run. A run that exceeds ``timeout_seconds`` counts as failed.
    """
    root = _local_folder(scratch_root)

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pid, work = _attempt_folder(root)
        try:
            whole = os.path.join(work, "records.txt")
            starts = array("q", [0])  # where each record starts in the file, so that none is held in memory
            _write_input(whole, _lines(batches), encoding, starts)
            waiting = [(0, len(starts) - 1)] if len(starts) > 1 else []
            while waiting:
                low, high = waiting.pop()
                folder = os.path.join(work, f"{low}-{high}")
                os.makedirs(folder)
                in_path = os.path.join(folder, "input.txt")
                _copy_range(whole, in_path, starts[low], starts[high])
                run = _run_once(command, options, folder, in_path, True, timeout_seconds)
                if not run.status:
                    yield from _run_rows(pid, run, output_encoding)
                else:
                    yield _rows(pid, FAILED_RUN, [f"status {run.status} on {high - low} records: {run.errors}"])
                    if high - low > 1:
                        middle = (low + high) // 2
                        waiting += [(middle, high), (low, middle)]
                    else:
                        with open(in_path, encoding=encoding) as fh:
                            yield _rows(pid, QUARANTINED, [fh.read().rstrip("\n") + REASON_MARK + run.errors])
                shutil.rmtree(folder, ignore_errors=True)
        finally:
            shutil.rmtree(work, ignore_errors=True)

    return records.select(value).mapInArrow(run_partition, RUN_SCHEMA)


@dataclass
class _Run:
    """One run of the program: its exit status, error text and the files it wrote."""

    status: int
    errors: str
    files: dict[str, str]


def _attempt_folder(root: str) -> tuple[int, str]:
    """The partition's number, and a new folder for this task attempt."""
    ctx = TaskContext.get()
    pid, attempt = (ctx.partitionId(), ctx.attemptNumber()) if ctx else (0, 0)
    work = os.path.join(root, f"part-{pid:05d}-attempt-{attempt}-{uuid.uuid4().hex}")
    os.makedirs(work)
    return pid, work


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    for batch in batches:
        for line in batch.column(0).to_pylist():
            yield "" if line is None else line


def _write_input(path: str, lines: Iterator[str], encoding: str, starts: array | None = None) -> int:
    """Write one record per line; ``starts`` gets the file position after each."""
    written = 0
    with open(path, "wb") as fh:
        for line in lines:
            fh.write((line + "\n").encode(encoding, "replace"))
            written += 1
            if starts is not None:
                starts.append(fh.tell())
    return written


def _copy_range(source: str, target: str, start: int, end: int, size: int = 1 << 20) -> None:
    with open(source, "rb") as src, open(target, "wb") as out:
        src.seek(start)
        while start < end:
            part = src.read(min(size, end - start))
            out.write(part)
            start += len(part)


def _run_once(command: list[str], options: dict[str, str] | None, work: str, in_path: str, logs: bool,
              timeout_seconds: float | None) -> _Run:
    out_path = os.path.join(work, "output.txt")
    err_path = os.path.join(work, "error_log.txt") if logs else None
    edit_path = os.path.join(work, "edit_log.txt") if logs else None
    args = program_arguments(command, run_options(in_path, out_path, err_path, edit_path, options))
    try:
        done = subprocess.run(args, cwd=work, timeout=timeout_seconds, stdout=subprocess.DEVNULL, stderr=subprocess.PIPE)
        status, stderr = done.returncode, done.stderr
    except subprocess.TimeoutExpired as late:
        status, stderr = -1, f"no end after {timeout_seconds} seconds\n".encode() + (late.stderr or b"")
    errors = f"{stderr[-2000:].decode('utf-8', 'replace')}\n{_tail(err_path)}".strip() if status else ""
    return _Run(status, errors, {k: p for k, p in ((RECORD, out_path), (ERROR_LOG, err_path), (EDIT_LOG, edit_path)) if p})


def _run_rows(pid: int, run: _Run, encoding: str) -> Iterator[pa.RecordBatch]:
    for kind, path in run.files.items():
        if os.path.exists(path):
            yield from _file_batches(pid, kind, path, encoding)


def _tail(path: str | None, size: int = 2000) -> str:
    """The end of a text file, '' if there is none."""
    if not path or not os.path.exists(path):
        return ""
    with open(path, "rb") as fh:
        fh.seek(max(0, os.path.getsize(path) - size))
        return fh.read().decode("utf-8", "replace")


def _file_batches(pid: int, kind: str, path: str, encoding: str, size: int = 10_000):
    buf: list[str] = []
    with open(path, "r", encoding=encoding, errors="replace", newline="") as fh:
        for line in fh:
            buf.append(line.rstrip("\r\n"))
            if len(buf) >= size:
                yield _rows(pid, kind, buf)
                buf = []
    if buf:
        yield _rows(pid, kind, buf)


def _rows(pid: int, kind: str, values: list[str]) -> pa.RecordBatch:
    schema = pa.schema([("partition_id", pa.int32()), ("kind", pa.string()), ("value", pa.string())])
    return pa.RecordBatch.from_arrays([pa.array([pid] * len(values), pa.int32()), pa.array([kind] * len(values)), pa.array(values)], schema=schema)


def program_output(run: DataFrame) -> DataFrame:
    """The result records of a run, as the classifier output table."""
    return run.where(run.kind == RECORD).selectExpr("partition_id", "value AS record")


def program_logs(run: DataFrame) -> DataFrame:
    """The error and edit log lines of a run and the errors of failed ones, tagged by partition."""
    return run.where(~run.kind.isin(RECORD, QUARANTINED))


def quarantined_records(run: DataFrame) -> DataFrame:
    """``partition_id, record, errors`` of the records that stop the program when sent alone."""
    parts = F.split("value", REASON_MARK, 2)
    return run.where(run.kind == QUARANTINED).select("partition_id", parts[0].alias("record"), parts[1].alias("errors"))
