"""Publish multiple job outputs in a single all-or-nothing commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starmart.storage import SharedPath, new_folder

_COMMITTED = "committed"


class Publication:
    """Stage and publish the ``<area>/<name>`` directories a job owns under an output directory.

    Outputs are first staged under ``_versions``, hidden from readers, and committed with a single
    marker file. They are then swapped with the previous outputs, which remain in the staging
    directory until a retention policy expires them. The next caller completes any interrupted swap.
    """

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        self._folder = SharedPath(spark, output_dir)
        self._name = name
        self._drafts = self._folder / f"_versions/{name}"

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a staging directory that is published on success and discarded on failure."""
        self.complete()
        with new_folder(self._drafts) as staging:
            yield f"{staging.uri}/new"
            (staging / _COMMITTED).create_text("")
        self._swap(staging)

    def complete(self) -> None:
        """Finish publishing any committed outputs that are still staged."""
        for name in self._drafts.names():
            if (self._drafts / f"{name}/{_COMMITTED}").exists():
                self._swap(self._drafts / name)

    def _swap(self, staging: SharedPath) -> None:
        for area in (staging / "new").names():
            source = staging / f"new/{area}/{self._name}"
            target = self._folder / f"{area}/{self._name}"
            if source.exists():
                if target.exists():
                    target.move_to(staging / f"replaced/{area}")
                source.move_to(target)
