"""Which folders make up a stored table, switched in one atomic step.

Each change writes its rows to new folders and then adds one small numbered
file that lists all folders of the table. Readers follow the highest number, so
a job that dies halfway leaves the table as it was. A reader that needs a version
for longer leaves a note of its folders, which a clean-up then spares.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

LOG = "_versions"
READERS = "_readers"


class ChangedMeanwhile(RuntimeError):
    """Another job changed the table after this one had read it."""


@dataclass(frozen=True)
class Version:
    number: int
    folders: tuple[str, ...]  # relative to the table's folder
    buckets: int  # key buckets that the table is split into
    marks: dict[str, int] = field(default_factory=dict)  # how far sources were read
    by_part: bool = False  # whether large facts are filed by a part of their key


class VersionLog:
    """The numbered versions of the table in folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.hadoop = spark._jvm.org.apache.hadoop.fs
        self.text = spark._jvm.org.apache.commons.io.IOUtils
        self.no_options = spark.sparkContext._gateway.new_array(getattr(self.hadoop, "Options$Rename"), 0)
        self.conf = spark._jsc.hadoopConfiguration()
        self.files = self._at("").getFileSystem(self.conf)

    def _at(self, name: str):
        return self.hadoop.Path(f"{self.path}/{name}" if name else self.path)

    def folders(self, name: str) -> list[str]:
        """The names of the folders inside ``name``, none if it doesn't exist."""
        if not self.files.exists(self._at(name)):
            return []
        return [s.getPath().getName() for s in self.files.listStatus(self._at(name)) if s.isDirectory()]

    def _names(self, folder: str) -> list[str]:
        if not self.files.exists(self._at(folder)):
            return []
        return [s.getPath().getName() for s in self.files.listStatus(self._at(folder))]

    def _content(self, name: str) -> dict:
        stream = self.files.open(self._at(name))
        try:
            return json.loads(self.text.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _write(self, name: str, content: dict):
        path = self._at(name)
        stream = self.files.create(path, False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        return path

    def numbers(self) -> list[int]:
        """The numbers of all versions that can be read, oldest first."""
        return sorted(int(name) for name in self._names(LOG) if name.isdigit())

    def current(self) -> Version | None:
        """The latest version, or ``None`` if the table was never written."""
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else None

    def version(self, number: int) -> Version:
        content = self._content(f"{LOG}/{number}")
        return Version(number, tuple(content["folders"]), content["buckets"], content.get("marks", {}), content.get("by_part", False))

    def commit(self, before: Version | None, folders: list[str], buckets: int, marks: dict[str, int] | None = None) -> None:
        """Makes ``folders`` the table's content, if ``before`` still is the
        latest version; raises :class:`ChangedMeanwhile` otherwise. ``marks`` are
        added to those that the table has."""
        number = before.number + 1 if before else 1
        content = {"folders": folders, "buckets": buckets, "marks": (before.marks if before else {}) | (marks or {}),
                   "by_part": before.by_part if before else True}
        written = self._write(f"{LOG}/.{uuid.uuid4().hex}", content)
        context = self.hadoop.FileContext.getFileContext(self.files.getUri(), self.conf)
        try:
            context.rename(written, self._at(f"{LOG}/{number}"), self.no_options)
        except Py4JJavaError as error:
            self.files.delete(written, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                raise ChangedMeanwhile(f"{self.path}: version {number} exists already; run the job again") from error
            raise

    @contextmanager
    def reading(self, number: int) -> Iterator[Version]:
        """The version ``number``, whose data stays until the block ends."""
        version = self.version(number)
        note = self._write(f"{READERS}/{number}-{uuid.uuid4().hex}", {"folders": version.folders})
        try:
            yield self.version(number)  # fails if the version went before the note was there
        finally:
            self.files.delete(note, False)

    def read_now(self) -> dict[int, set[str]]:
        """The versions with readers, and their folders."""
        return {int(name.split("-")[0]): set(self._content(f"{READERS}/{name}")["folders"])
                for name in self._names(READERS) if name[0].isdigit()}

    def remove(self, names: list[str]) -> None:
        for name in names:
            self.files.delete(self._at(name), True)
