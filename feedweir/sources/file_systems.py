"""Resolve paths to URIs that are consistent across nodes, and open them directly from tasks."""

import re
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from feedweir.session import is_local
from feedweir.sources.folders import Folder

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_URI = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)


def resolve_shared_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a fully qualified URI, as Spark's readers and writers would.

    On a cluster, a path that resolves to the local file system is rejected unless it has an
    explicit ``file:`` scheme, which indicates that the folder is mounted on every node.
    """
    if _URI.fullmatch(path):
        _parse_uri(path)
    uri = Folder(spark, path).uri
    if (
        _parse_uri(uri)[0] == "file"
        and not path.startswith("file:")
        and not is_local(spark)
    ):
        raise ValueError(
            f"{path} is local to each machine; spell it file:{path} if it is shared"
        )
    return uri


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from ``resolve_shared_uri``."""
    scheme, host, path = _parse_uri(uri)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{scheme}://{host}{quote(path)}")


def _parse_uri(uri: str) -> tuple[str, str, str]:
    parts = _URI.fullmatch(uri)
    if not parts or parts["scheme"] not in _ARROW_SCHEMES:
        raise ValueError(
            f"Tasks can't open {uri}; they support {', '.join(_ARROW_SCHEMES)}"
        )
    return _ARROW_SCHEMES[parts["scheme"]], parts["host"] or "", parts["path"] or "/"
