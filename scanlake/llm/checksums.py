"""Checksum and format validators that distinguish identifiers from similar-looking text."""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter

LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def passes_luhn(text: str) -> bool:
    reversed_digits = extract_digits(text)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(LUHN_DOUBLED[digit] for digit in reversed_digits[1::2])
    ) % 10 == 0


def is_card(text: str) -> bool:
    return 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text)


def is_phone(text: str) -> bool:
    return 10 <= len(extract_digits(text)) <= 15


def is_iban(text: str) -> bool:
    """Validate an IBAN's length and ISO 7064 mod-97 checksum.

    With the first four characters moved to the end, the remainder must be 1.
    """
    compact = text.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(text: str) -> bool:
    """Validate the check digit of a US bank routing number."""
    return (
        sum(
            weight * digit for weight, digit in zip((3, 7, 1) * 3, extract_digits(text))
        )
        % 10
        == 0
    )


def is_social_security_number(text: str) -> bool:
    """Validate an SSN, rejecting area, group and serial numbers that are never issued."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(text: str) -> bool:
    """Check that no octet exceeds 255, allowing any number of leading zeros."""
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Check for a valid address with at least three groups, to exclude code such as ``a::b``."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def looks_random(text: str) -> bool:
    """Check for the high Shannon entropy and mix of digits and letters of a generated key."""
    probabilities = (count / len(text) for count in Counter(text).values())
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= 3 and len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", text)) >= 2
