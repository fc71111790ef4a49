"""URL cleaning and resolution.

``normalize_url`` without a base is a native expression.  Resolving a
relative reference against a base follows RFC 3986, which has no native
Spark function, so that path runs ``urllib.parse`` inside an Arrow-batched
pandas UDF; its result goes through the same native expression.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageforge.functions.text import clean_text

# scheme ":" "//" authority rest  (authority ends at the first / ? or #)
_ABSOLUTE = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$"
# An authority with brackets must hold an IPv6 or IPvFuture literal: [::1], [v1.x], then an optional port.
_BRACKETED = r"^([^@\[\]]*@)?\[(v[0-9A-Fa-f]+\..+|[0-9A-Fa-f]*:[0-9A-Fa-f:.]*(%[^\]]+)?)\](:[0-9]*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_url(c) -> Column:
    """Clean a URL and keep it only when it is http(s) with a non-empty authority.

    The scheme is lower-cased; host case, path, query and fragment are kept;
    an empty trailing ``?`` or ``#`` is dropped.  A host with an unbalanced
    bracket is rejected (null).
    """
    u = clean_text(c)
    scheme = F.lower(F.regexp_extract(u, _ABSOLUTE, 1))
    authority = F.regexp_extract(u, _ABSOLUTE, 2)
    rest = F.regexp_extract(u, _ABSOLUTE, 3)
    path = F.regexp_extract(rest, r"^([^?#]*)", 1)
    query = F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1)
    has_fragment = F.locate("#", rest) > 0
    fragment = F.regexp_extract(rest, r"^[^#]*#(.*)$", 1)
    rebuilt = F.concat(
        scheme,
        F.lit("://"),
        authority,
        path,
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        F.when(has_fragment & (fragment != ""), F.concat(F.lit("#"), fragment)).otherwise(F.lit("")),
    )
    has_bracket = (F.locate("[", authority) > 0) | (F.locate("]", authority) > 0)
    ok = scheme.isin("http", "https") & (authority != "") & (~has_bracket | authority.rlike(_BRACKETED))
    return F.when(u.rlike(_ABSOLUTE) & ok, rebuilt)


def url_host(c) -> Column:
    """The URL's authority, lower-cased (null when the URL has none)."""
    host = F.regexp_extract(_col(c), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def url_path_and_query(c) -> Column:
    """Everything after the authority: path, query and fragment ('/' when empty)."""
    rest = F.regexp_extract(_col(c), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(.*)$", 1)
    return F.when(rest == "", F.lit("/")).otherwise(rest)


# --- Python helpers used inside vectorised UDFs -----------------------------

# A private-use character that stands for a semicolon during resolution.
_SEMICOLON = "\uf03b"


def resolve_href_py(base, href):
    """Resolve an href found on a page against the page URL (None if impossible).

    ``urljoin`` drops a ``;`` that ends a path, so none is shown to it.
    """
    if href is None:
        return None
    try:
        return urljoin(base.replace(";", _SEMICOLON), href.replace(";", _SEMICOLON)).replace(_SEMICOLON, ";")
    except ValueError:
        return None


_RESOLVED = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("error", T.BooleanType())]
)


@F.pandas_udf(_RESOLVED)
def _resolve(links: pd.Series, pages: pd.Series) -> pd.DataFrame:
    """Each link as seen from its page; ``error`` marks those that cannot be parsed."""
    wanted = links.notna() & pages.notna()
    joined = [resolve_href_py(page, link) if use else link for page, link, use in zip(pages, links, wanted)]
    failed = [use and url is None for url, use in zip(joined, wanted)]
    return pd.DataFrame({"url": pd.Series(joined, dtype=object), "error": pd.Series(failed, dtype=bool)})


def _well_formed(url: Column) -> Column:
    """Whether an absolute URL's host has no brackets or a bracketed address."""
    authority = F.regexp_extract(url, _ABSOLUTE, 2)
    return url.rlike(_ABSOLUTE) & (~authority.rlike(r"[\[\]]") | authority.rlike(_BRACKETED))


def normalize_url_with_base(url, base) -> Column:
    """struct(url, error): url resolved against base (RFC 3986), then normalised.

    Absolute links on well-formed pages need no resolution: the Python worker
    gets a null for them.
    """
    link, page = clean_text(_col(url)), clean_text(_col(base))
    settled = F.coalesce(_well_formed(link) & (page.isNull() | _well_formed(page)), F.lit(False))
    resolved = _resolve(F.when(~settled, link), F.when(~settled, page))
    final = normalize_url(F.when(settled, link).otherwise(resolved["url"]))
    return F.struct(final.alias("url"), resolved["error"].alias("error"))
