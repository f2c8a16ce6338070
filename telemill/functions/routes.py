"""Normalize paths, URLs and span names to routes and hosts that contain no IDs.

URLs are parsed with a regex rather than `parse_url` because malformed URLs must be normalized
too, not rejected or passed through.
"""

from __future__ import annotations

from telemill.functions.rule import let, quote, rule

# HTTP methods recognized at the start of a transaction or span name.
HTTP_METHODS = ("GET", "POST", "PUT", "PATCH", "DELETE", "HEAD", "OPTIONS")
# A first path segment longer than this is treated as an ID.
MAX_SEGMENT_LENGTH = 40

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+://"
_HAS_SCHEME = quote(rf"\A{_SCHEME}")
# Matches any string. Groups: 1 scheme, 2 host without credentials, 3 port, 4 path, query and fragment.
_URL_PATTERN = quote(
    rf"(?s)\A((?:{_SCHEME})?+)(?:[^/?#]*@)?+([^/?#]*?)((?::[0-9]++)?)((?:[/?#].*)?)\z"
)
_HTTP_REQUEST_PATTERN = quote(rf"(?i)\A({'|'.join(HTTP_METHODS)})\s++(\S++)")
_ROUTE_PARAMETER = quote(
    r"(?:\A|/)(?:\*[^/\n]*|:[^/\n]+|\{[^/\n]+\}|<[^/\n]+>|\[[^/\n]+\])(?:/|\z)"
)


def _extract_url_part(url: str, group: int) -> str:
    return f"regexp_extract({url}, {_URL_PATTERN}, {group})"


@rule
def strict_path(path: str) -> str:
    """Strip the query and fragment. Route templates are preserved; raw paths keep at most their first segment."""

    def normalize_path(base_path: str) -> str:
        truncated_path = let(
            f"substring_index(trim(LEADING '/' FROM {base_path}), '/', 1)",
            lambda segment: f"""IF({segment} = '', '/', concat(
                IF(startswith({base_path}, '/'), '/', ''),
                IF({segment} RLIKE '[0-9]' OR length({segment}) > {MAX_SEGMENT_LENGTH}, ':id', {segment}),
                IF(contains(trim(BOTH '/' FROM {base_path}), '/'), '/:path', '')))""",
        )
        return (
            f"IF({base_path} RLIKE {_ROUTE_PARAMETER}, {base_path}, {truncated_path})"
        )

    return let(
        f"substring_index(substring_index({path}, '?', 1), '#', 1)", normalize_path
    )


@rule
def url_host(url: str) -> str:
    """Return the URL's host without credentials or port, or null if it has no scheme or host."""
    return (
        f"IF({url} RLIKE {_HAS_SCHEME}, nullif({_extract_url_part(url, 2)}, ''), NULL)"
    )


@rule
def target_host(target: str) -> str:
    """Return the host of a request target, or null for a relative path. The scheme is optional."""

    def host_or_null(host: str) -> str:
        return f"""IF({host} != '' AND (contains({host}, '.') OR lower({host}) = 'localhost'
            OR {target} RLIKE {_HAS_SCHEME} OR {_extract_url_part(target, 3)} != ''), {host}, NULL)"""

    return let(_extract_url_part(target, 2), host_or_null)


@rule
def route_name(name: str) -> str:
    """Normalize the raw path or URL in a transaction or span name. Other names are unchanged."""
    normalized_target = let(
        f"regexp_extract({name}, {_HTTP_REQUEST_PATTERN}, 2)",
        lambda target: f"coalesce({target_host.sql(target)}, {strict_path.sql(target)})",
    )
    return f"""CASE
        WHEN startswith({name}, '/') THEN {strict_path.sql(name)}
        WHEN {name} RLIKE {_HTTP_REQUEST_PATTERN} THEN concat(upper(regexp_extract({name}, {_HTTP_REQUEST_PATTERN}, 1)), ' ', {normalized_target})
        ELSE {name} END"""


@rule
def strict_url(url: str) -> str:
    """Normalize a URL to its scheme, host and route."""
    origin = f"IF({url} RLIKE {_HAS_SCHEME}, regexp_replace({url}, {_URL_PATTERN}, '$1$2'), '')"
    path = f"IF({url} RLIKE {_HAS_SCHEME}, {_extract_url_part(url, 4)}, {url})"
    return f"concat({origin}, {strict_path.sql(path)})"


@rule
def request_name(method: str, url: str) -> str:
    """Build the default name of an outgoing request from its method and host."""
    return f"concat(coalesce({method}, 'GET'), ' ', coalesce({url_host.sql(url)}, 'unknown host'))"
