"""URI and path expressions. Parsing does not normalize, decode or case-fold the input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blobpack.functions import ColumnOrName, as_column

DEFAULT_STORE = "default"
STORE_PATTERN = r"^[A-Za-z0-9]+://[^/]*"


def store_prefix(uri: ColumnOrName) -> Column:
    """Return the leading ``scheme://authority`` verbatim, or an empty string if absent."""
    return F.regexp_extract(uri, STORE_PATTERN, 0)


def store_of(uri: ColumnOrName = "uri") -> Column:
    """Return the URI's ``store_prefix``, falling back to ``default``."""
    return F.coalesce(F.nullif(store_prefix(uri), F.lit("")), F.lit(DEFAULT_STORE))


def basename(path: ColumnOrName) -> Column:
    """Return the path segment after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the path up to and including the last slash, or an empty string if it has none."""
    return F.left(path, F.length(path) - F.length(basename(path)))


def folders_of(uri: ColumnOrName) -> Column:
    """Return all ancestor folders of a URI, starting from the store root."""
    parts = F.split(uri, "/")
    prefixes = F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda _, depth: F.concat(
            F.array_join(F.slice(parts, 1, depth + 1), "/"), F.lit("/")
        ),
    )
    return F.filter(
        prefixes, lambda prefix: F.length(prefix) > F.length(store_prefix(uri))
    )


def is_hidden(path: ColumnOrName) -> Column:
    """Check if the basename starts with ``_`` or ``.``, marking a temporary or metadata file."""
    return F.left(basename(path), F.lit(1)).isin("_", ".")


def with_trailing_slash(folder: ColumnOrName) -> Column:
    folder = as_column(folder)
    return F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/")))


def join_path(folder: ColumnOrName, name: ColumnOrName) -> Column:
    return F.concat(with_trailing_slash(folder), as_column(name).cast("string"))


def is_safe_file_uri(uri: ColumnOrName) -> Column:
    """Check that a URI is safe to restore to: it has a basename and no ``..`` path traversal."""
    return (basename(uri) != "") & ~F.array_contains(F.split(uri, "/"), "..")


def name_digest(text: ColumnOrName) -> Column:
    """Return the first 128 bits of the name's SHA-256 digest, in hex."""
    return F.left(F.sha2(text, 256), F.lit(32))


def store_folder(store: ColumnOrName) -> Column:
    """Build a unique folder name for a store from a readable label and a digest."""
    label = F.left(F.regexp_replace(store, r"\W+", "-"), F.lit(48))
    return F.concat(label, F.lit("~"), name_digest(store))


def harmless_folder(folder: ColumnOrName) -> Column:
    """Sanitize a folder into a portable, traversal-safe path with leading and trailing slashes."""
    folder = F.translate(F.btrim(folder, F.lit("/")), ":\0", "--")
    shortened = F.concat(F.left(folder, F.lit(40)), F.lit("~"), name_digest(folder))
    path = F.concat(
        F.lit("/"), F.when(F.octet_length(folder) > 240, shortened).otherwise(folder)
    )
    # Consecutive slashes need two passes because matches do not overlap.
    for unsafe, safe in [("/.", "/-."), ("//", "/-/"), ("//", "/-/")]:
        path = F.replace(path, F.lit(unsafe), F.lit(safe))
    return F.concat(F.rtrim(path, F.lit("/")), F.lit("/"))


def sanitize_name(name: ColumnOrName) -> Column:
    """Return the name if it is a valid file name, otherwise its digest."""
    name = as_column(name)
    is_valid = (
        ~name.isin("", ".", "..")
        & ~name.rlike(r"[/\x00]")
        & (F.octet_length(name) <= 255)
    )
    return F.when(is_valid, name).otherwise(name_digest(name))
