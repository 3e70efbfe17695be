"""Secret detection rules: the trigger keywords, regex and checksum for each kind of secret."""

from collections.abc import Callable
from dataclasses import dataclass

from linkrank.llm import checksums


@dataclass(frozen=True)
class SecretRule:
    """A rule for one kind of secret. Matches must start with one of the lowercase ``keywords``.

    The secret value is the pattern's ``value`` group if it has one, otherwise the whole match. It
    must have at least ``min_length`` characters and pass ``check``. Rules without a fixed prefix
    set ``by_shape`` to match keywords by character class: ``x`` stands for any of ``0-9a-f`` and
    ``-`` for a dash or a space.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    check: Callable[[str], bool] | None = None
    by_shape: bool = False


def _token_rule(
    kind: str,
    keywords: str,
    token_pattern: str,
    check: Callable[[str], bool] | None = None,
) -> SecretRule:
    pattern = rf"(?<![A-Za-z0-9])(?:{token_pattern})(?![A-Za-z0-9])"
    return SecretRule(kind, tuple(keywords.split()), pattern, check=check)


# Provider-agnostic rules: credential assignments, access key ids and long hex strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=12,
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", ("x" * 16,), r"[0-9a-f]+", min_length=16, by_shape=True),
)

_CARD_PATTERN = r"(?<![\w.-])[2-6]\d{3}(?:\d{11,15}|([ -])\d{4}\1\d{4}\1\d{4})(?![\w-])"
_BASE58_PATTERN = f"[{checksums.BASE58}]"
_PEM_LABEL_PATTERN = r"(?:[A-Z0-9]{2,12} ){0,2}PRIVATE KEY(?: BLOCK)?-----"

# Rules for specific credentials with published formats.
FORMAT_RULES = (
    _token_rule(
        "github",
        "ghp_ gho_ ghu_ ghs_ ghr_",
        r"gh[pousr]_[^\W_]{36}",
        checksums.has_crc32_suffix,
    ),
    _token_rule("npm", "npm_", r"npm_[^\W_]{36}", checksums.has_crc32_suffix),
    _token_rule(
        "age_key",
        "age-secret-key-1",
        rf"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}",
        checksums.passes_bech32,
    ),
    _token_rule(
        "nostr_key",
        "nsec1",
        rf"nsec1[{checksums.BECH32}]{{58}}",
        checksums.passes_bech32,
    ),
    _token_rule(
        "wallet_key",
        "xprv yprv zprv",
        rf"[xyz]prv{_BASE58_PATTERN}{{107}}",
        checksums.passes_base58check,
    ),
    _token_rule(
        "iban",
        "iban",
        r"(?i:iban):? {0,3}(?P<value>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?)",
        checksums.passes_mod97,
    ),
    SecretRule(
        "card",
        ("x" * 15, "xxxx-xxxx-xxxx-xxxx"),
        _CARD_PATTERN,
        check=checksums.passes_luhn,
        by_shape=True,
    ),
    _token_rule(
        "jwt",
        "eyj",
        r"(?<![_-])eyJ[\w-]{8,}+\.[\w-]++\.[\w-]{16,}+",
        checksums.has_jose_header,
    ),
    _token_rule("github_fine_grained", "github_pat_", r"github_pat_\w{82}"),
    _token_rule("gitlab", "glpat-", r"glpat-[\w-]{20,}+"),
    _token_rule("google_api", "aiza", r"AIza[\w-]{35}"),
    _token_rule("hugging_face", "hf_", r"hf_[A-Za-z]{34}"),
    _token_rule("pypi", "pypi-age", r"pypi-AgE[\w-]{50,}+"),
    _token_rule("sendgrid", "sg.", r"SG\.[\w-]{22}\.[\w-]{43}"),
    _token_rule(
        "slack",
        "xoxa- xoxb- xoxp- xoxr- xoxs-",
        r"xox[abprs]-\d{8,14}-[A-Za-z0-9-]{10,}+",
    ),
    _token_rule("stripe", "sk_live_ rk_live_", r"[sr]k_live_[^\W_]{20,}+"),
    _token_rule("temporary_access", "asia", r"ASIA[A-Z2-7]{16}"),
    _token_rule(
        "authorization",
        "authorization:",
        r"(?i:authorization: {0,3}(?:bearer|basic) )(?P<value>[\w+/.=~-]{16,}+)",
    ),
    SecretRule(
        "url_password", ("://",), r"://[\w.%-]{1,64}:(?P<value>[^\s/@?]{4,128})@"
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        rf"-----BEGIN {_PEM_LABEL_PATTERN}(?:(?:[\w\s+/=:,.\\]|-(?!-))*+-----END {_PEM_LABEL_PATTERN}"
        r"|(?:\s++[A-Za-z0-9+/=]{32,}+)+)",
    ),
)

STANDARD_RULES = GENERIC_RULES + FORMAT_RULES
