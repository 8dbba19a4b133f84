"""Persistence for the library's pipeline stages in the standard Spark ML format."""

from __future__ import annotations

from pyspark.ml.util import DefaultParamsWriter

from nightrate.storage.files import Folder


class StageWriter(DefaultParamsWriter):
    """Writes a stage's parameters directly from the driver.

    The default writer runs a Spark job to write a single line, which starts one Python worker
    per cluster core, sequentially.
    """

    def saveImpl(self, path: str) -> None:
        stage = self.instance
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "sparkVersion": self.sparkSession.version,
            "uid": stage.uid,
            "paramMap": self.extractJsonParams(stage, skipParams=[]),
            "defaultParamMap": {},
        }
        Folder(self.sparkSession, f"{path}/metadata").create_json(
            "part-00000", metadata
        )
