"""SQL expression builders for URLs and HTTP statuses. URLs are treated as exact strings and never normalised."""

# A request that received no response has a null status and counts as failed.
SUCCEEDED = "(status IS NOT NULL AND status >= 200 AND status <= 299)"


def extract_origin(url: str) -> str:
    """Extract the scheme and host: everything before the third slash, or the whole URL if there is none."""
    return f"substring_index({url}, '/', 3)"


def absolute_url(base_url: str, href: str) -> str:
    """Return the href unchanged if it starts with `http`; otherwise append it directly to the base URL."""
    return f"IF(startswith({href}, 'http'), {href}, concat({base_url}, {href}))"
