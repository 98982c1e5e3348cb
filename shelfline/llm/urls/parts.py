"""Column expressions for parsing URLs."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from shelfline.llm.support.frames import ascii_lower

# Common multi-label public suffixes. The top-level domain alone always counts as a suffix.
COMPOUND_SUFFIXES = frozenset("""
    ac.uk co.uk gov.uk org.uk com.au edu.au gov.au net.au org.au co.nz org.nz ac.jp co.jp ne.jp or.jp co.kr
    com.cn edu.cn gov.cn net.cn org.cn com.hk com.tw com.sg ac.in co.in gov.in co.id co.il com.tr com.ua com.pl
    co.za com.ar com.br gov.br org.br com.co com.mx
    appspot.com blogspot.com github.io gitlab.io herokuapp.com netlify.app pages.dev s3.amazonaws.com vercel.app
    """.split())


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first `://` up to a `/`, `?` or `#`. Empty if there is none."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Return the URL path, without the query string or fragment. Empty if there is none."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot, so that variants of a host share one reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def extract_public_suffix(
    site: Column, compound_suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> Column:
    """Return the site's longest public suffix, or an empty string for an IP address."""
    suffix = when(site.rlike(r"^([0-9.]*\z|\[)"), "")
    for n_labels in sorted(
        {known_suffix.count(".") + 1 for known_suffix in compound_suffixes},
        reverse=True,
    ):
        candidate = substring_index(site, ".", -n_labels)
        suffix = suffix.when(candidate.isin(sorted(compound_suffixes)), candidate)
    return suffix.otherwise(substring_index(site, ".", -1))


def extract_registered_domain(site: Column, suffix: Column) -> Column:
    """Return the registered domain: the public suffix plus one label. IP addresses are returned unchanged."""
    n_labels = size(split(suffix, r"\.")) + 1
    return when(suffix == "", site).otherwise(
        call_function("substring_index", site, lit("."), -n_labels)
    )
