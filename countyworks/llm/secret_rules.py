"""Regex rules for detecting secrets."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the span of ``group`` in each leftmost match, if at least ``min_length`` long.

    With ``whole_match``, the span covers the entire match, but ``min_length`` still applies to the group.
    The pattern must be valid in both RE2 and Python, so lookarounds and backreferences are not supported.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """The rule's kind and a hash of its definition, so that editing a rule changes its version."""
        definition = repr((self.kind, self.pattern, self.group, self.min_length))
        suffix = "+whole" if self.whole_match else ""
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}{suffix}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        valid_matches = (
            match
            for match in matches
            if match.end(self.group) - match.start(self.group) >= self.min_length
        )
        return [
            match.span(0 if self.whole_match else self.group) for match in valid_matches
        ]


# Credential assignments, access key ids and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Documented key and token formats, and credentials in URLs and request headers.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\sA-Za-z0-9+/=]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,})"),
    Rule("slack_token", r"\bxox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@\[\]]+)@", 1, 3),
    Rule("bearer", r"(?i)\bauthorization: *(?:bearer|basic) +([\w.~+/=-]+)", 1, 12),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

# Reports include the whole assignment, starting at its keyword, whereas redaction removes only the value.
REPORT_RULES = tuple(
    replace(rule, whole_match=True) if rule.kind == "assign" else rule
    for rule in DEFAULT_RULES
)
