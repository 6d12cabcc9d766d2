"""Column expressions for parsing URLs. All parts are empty if the URL is null or has no ``://``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipesieve.llm.text import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    return ascii_lower(_extract_part(url, 1))


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_part(url, 2)


def query(url: Column) -> Column:
    """Extract the query string up to ``#``, including the leading ``?``."""
    return _extract_part(url, 3)


def reversed_host_key(url: Column) -> Column:
    """Build a SURT-style key that sorts by domain: ``com,example,blog)/a?b`` for ``https://blog.example.com/a?b#c``."""
    reversed_labels = F.reverse(F.split(host(url), r"\."))
    normalized_path = F.when(path(url) == "", "/").otherwise(path(url))
    return F.concat(
        F.concat_ws(",", reversed_labels), F.lit(")"), normalized_path, query(url)
    )


def _extract_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
