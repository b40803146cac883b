"""PyArrow filesystem clients, configured from Hadoop settings passed to tasks as JSON."""

import json
from collections.abc import Mapping
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs

# "Secrets" in the key name makes Spark redact the value in its logs.
STORE_SETTINGS_KEY = "spark.blobpack.storeSecrets"

_S3_SCHEMES = {"s3", "s3a", "s3n"}
_ARROW_SCHEMES = {"gs", "gcs", "abfs", "abfss"}
# Schemes the Hadoop client supports by default. PyArrow calls that client through libhdfs.
_HADOOP_SCHEMES = set(
    "hdfs viewfs webhdfs swebhdfs wasb wasbs adl ofs o3fs oss ftp".split()
)
# Maps S3A setting names, without their prefix, to PyArrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "assumed.role.arn": "role_arn",
}


class StoreUnavailableError(RuntimeError):
    """A supported or configured store is unavailable. Never raised for a missing file."""


class UnknownSchemeError(OSError):
    """The URI scheme is neither built in nor configured."""


@lru_cache(maxsize=256)
def connect(store: str, mount: str | None, settings: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem client and root path for a ``scheme://authority`` store."""
    scheme, _, authority = store.partition("://")
    conf = json.loads(settings)
    prefix = "fs.azure." if scheme.startswith("abfs") else f"fs.{scheme}."
    try:
        if mount:
            return fs.FileSystem.from_uri(mount)
        if scheme in _S3_SCHEMES:
            if options := _s3_options(authority, conf):
                return fs.S3FileSystem(**options), authority
            return fs.FileSystem.from_uri(f"s3://{authority}/")
        if scheme == "hdfs" and not authority:
            return fs.HadoopFileSystem("default", port=0, extra_conf=conf), ""
        if scheme in _HADOOP_SCHEMES or _settings_with_prefix(prefix, conf):
            conf["fs.defaultFS"] = store
            return fs.HadoopFileSystem("default", port=0, extra_conf=conf), ""
        if scheme in _ARROW_SCHEMES:
            return fs.FileSystem.from_uri(f"{store}/")
    except (pa.ArrowException, OSError, ValueError) as error:
        raise StoreUnavailableError(f"cannot use the store {store}: {error}") from error
    raise UnknownSchemeError(f"nothing defines the scheme of {store}")


def resolve_viewfs_link(
    mount_table: str, path: str, settings: str
) -> tuple[str, str] | None:
    """Return the matching ViewFs link's target and the remaining path, or None if none matches."""
    for link, target in _links(mount_table, settings):
        if f"{path}/".startswith(f"{link}/"):
            return target, path.removeprefix(link)
    return None


@lru_cache(maxsize=256)
def _links(mount_table: str, settings: str) -> list[tuple[str, str]]:
    mount_conf = _settings_with_prefix(
        f"fs.viewfs.mounttable.{mount_table or 'default'}.", json.loads(settings)
    )
    links = {
        link.rstrip("/"): target
        for link, target in _settings_with_prefix("link.", mount_conf).items()
    }
    if "linkFallback" in mount_conf:
        links[""] = mount_conf["linkFallback"]
    return sorted(links.items(), reverse=True)


def _s3_options(bucket: str, conf: Mapping[str, str]) -> dict[str, str]:
    s3a_conf = _settings_with_prefix("fs.s3a.", conf) | _settings_with_prefix(
        f"fs.s3a.bucket.{bucket}.", conf
    )
    options = {
        option: s3a_conf[name]
        for name, option in _S3_OPTIONS.items()
        if s3a_conf.get(name)
    }
    if s3a_conf.get("connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    return options


def _settings_with_prefix(prefix: str, settings: Mapping[str, str]) -> dict[str, str]:
    names = (name for name in settings if name.startswith(prefix))
    return {name.removeprefix(prefix): settings[name] for name in names}
