"""Browser-style URL resolution (RFC 3986, section 5.2), with no further normalisation."""

import re

_URL_PARTS = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)
_AUTHORITY = re.compile(r"//(?:.*@)?(?:\[[0-9A-Fa-f:.]+\]|[^\[\]:]+)(?::[0-9]*)?")
_C0_CONTROL_OR_SPACE = "".join(map(chr, range(0x21)))
# Browsers treat a backslash as a slash in URLs with these schemes.
_WEB_SCHEMES = {"http", "https", "ftp", "ws", "wss"}


def resolve_url(base_url: str, link: str) -> str | None:
    """Resolve ``link`` against ``base_url`` to an absolute URL, or return None if its host is malformed."""
    link = re.sub(r"[\t\n\r]", "", link.strip(_C0_CONTROL_OR_SPACE))
    base_scheme, base_authority, base_path, base_query, _ = _URL_PARTS.match(
        base_url
    ).groups("")
    scheme = _URL_PARTS.match(link)[1] or base_scheme
    is_same_scheme = scheme.lower() == base_scheme.lower()
    if scheme.lower() in _WEB_SCHEMES:
        link = re.sub(r"^[^?#]*", lambda match: match[0].replace("\\", "/"), link)
    _, authority, path, query, fragment = _URL_PARTS.match(link).groups("")

    if authority and not _AUTHORITY.fullmatch(authority):
        return None
    if not authority:
        if not is_same_scheme:
            return link
        authority = base_authority
        if not path:
            path, query = base_path, query or base_query
        elif not path.startswith("/"):
            path = f"{base_path.rpartition('/')[0]}/{path}"
    return f"{scheme}{scheme and ':'}{authority}{_remove_dot_segments(path)}{query}{fragment}"


def _remove_dot_segments(path: str) -> str:
    root, *segments = path.split("/")
    output_segments = []
    for position, segment in enumerate(segments, 1):
        normalized = segment.lower().replace("%2e", ".")
        if normalized == "..":
            del output_segments[-1:]
        if normalized not in (".", ".."):
            output_segments.append(segment)
        elif position == len(segments):
            output_segments.append("")
    return "/".join([root, *output_segments])
