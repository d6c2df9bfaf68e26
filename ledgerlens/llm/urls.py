"""URL canonicalization, so that equivalent URLs compare equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    trim,
    when,
)

_URL_PATTERN = (
    r"^(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)
# Tracking parameters, which do not affect the page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|$)"


def canonical_url(url: Column) -> Column:
    """Return the normalized host, path and query, or null if the URL is null or has no host.

    As in web archive indexes, http and https are treated as equivalent. The host is lowercased and
    stripped of `www.`, credentials and default ports. Query parameters are sorted, and tracking
    parameters, the path's trailing slash and the fragment are removed.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, n) for n in range(1, 5)
    )
    prefix = when(~lower(scheme).isin("", "http", "https"), concat(scheme, lit("://")))
    host = nullif(regexp_replace(lower(host), r"^www\.|\.?(?::80|:443)?$", ""), lit(""))
    query_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    path_and_query = concat_ws("?", regexp_replace(path, "/$", ""), query)
    return concat(coalesce(lower(prefix), lit("")), host, path_and_query)
