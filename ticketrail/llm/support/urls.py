"""Column functions for parsing URLs. They accept any string; null or input without `://` yields empty components."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"(?s)\A(.*?)://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def scheme(url: Column) -> Column:
    """Extract the scheme (everything before the first `://`), lowercasing ASCII letters only."""
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def host(url: Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?`, `#` or the end), lowercasing ASCII letters only."""
    return F.translate(
        _extract_url_part(url, 2), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def path(url: Column) -> Column:
    """Extract the path (after the host, up to `?`, `#` or the end)."""
    return _extract_url_part(url, 3)


def query(url: Column) -> Column:
    """Extract the query string (after the path, up to `#` or the end), including the leading `?`."""
    return _extract_url_part(url, 4)


def address(url: Column) -> Column:
    """Normalize a URL by lowercasing the scheme and host and dropping the fragment. Return null if it has no `://`."""
    return F.when(url.contains("://"), F.concat(_origin(url), path(url), query(url)))


def resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve a link reference against `base_url` and return the absolute URL."""
    link_path = F.regexp_extract(reference, r"\A[^?#]*", 0)
    query_and_fragment = F.substr(reference, F.length(link_path) + 1)
    base_dir = F.coalesce(
        F.nullif(F.regexp_extract(path(base_url), r"(?s)\A.*/", 0), F.lit("")),
        F.lit("/"),
    )
    full_path = F.when(link_path.startswith("/"), link_path).otherwise(
        F.concat(base_dir, link_path)
    )
    return (
        F.when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(scheme(base_url), F.lit(":"), reference),
        )
        .when(
            reference.startswith("?"),
            F.concat(_origin(base_url), path(base_url), reference),
        )
        .when(link_path == "", base_url)
        .otherwise(
            F.concat(
                _origin(base_url), _remove_dot_segments(full_path), query_and_fragment
            )
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _origin(url: Column) -> Column:
    return F.concat(scheme(url), F.lit("://"), host(url))


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == ".", acc).when(segment == "..", parent).otherwise(child)
        )

    terminated_path = F.regexp_replace(absolute_path, r"/\.\.?\z", "$0/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
