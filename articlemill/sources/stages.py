"""Track the completed stages of a long-running job so that a restart can skip them."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from articlemill.runtime.storage import Storage, join

_STAGE_MARKER_FILE = "_STAGE"


class StageRunner:
    """Run a sequence of resumable stages, each of which overwrites one folder.

    A completed stage writes a marker file to its folder, recording its settings and the unique ID
    of the upstream stage's output. A stage reruns if its marker is missing or does not match:
    after an interruption, a settings change, or a rerun of an upstream stage.
    """

    def __init__(self, spark: SparkSession, source: str):
        self._storage = Storage(spark)
        self._source = source

    def run(self, folder: str, write: Callable[[], object], **settings: object) -> None:
        """Call ``write``, which must overwrite ``folder``, unless the output is up to date."""
        marker_path = join(folder, _STAGE_MARKER_FILE)
        lineage = {"source": self._source, "settings": repr(settings)}
        marker = (
            json.loads(self._storage.read_text(marker_path))
            if self._storage.exists(marker_path)
            else {}
        )
        if marker.get("made_from") != lineage:
            if marker:
                self._storage.write(marker_path, "{}")
            write()
            marker = {"made_from": lineage, "output": uuid.uuid4().hex}
            self._storage.write(marker_path, json.dumps(marker, indent=2))
        self._source = marker["output"]
