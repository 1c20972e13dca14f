"""License detection templates, written in the markup that ``template_automata`` parses."""

from __future__ import annotations

from chartveil.llm.template_automata import Template


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


def _version(number: int) -> str:
    return _one_of(
        f"version {number}", f"v{number}", f"v {number}", f"{number}"
    ) + _optional(".0")


_HOLDER = '<<var;name="holder";match=".+">>'
_LICENSE = _one_of("license", "licence")
_BULLET = '<<var;name="bullet";match=".{0,1}">>'
_FSF_CLAUSE = _optional(
    f"as published by the Free Software Foundation{_optional(', either')}"
)

# Short key phrases indicating that a text mentions its licensing terms.
PHRASES = (
    Template("cc-by-phrase", "cc-by", "cc by"),
    Template("gpl-phrase", "gpl", "general public license"),
    Template("reserved-phrase", "reserved", "all rights reserved"),
)

# Conditions that a Creative Commons license can add to attribution, keyed by abbreviation.
_CC_CONDITIONS = {
    "nc": _one_of("NC", "NonCommercial", "Non-Commercial"),
    "nd": _one_of("ND", "NoDerivatives", "NoDerivs", "No Derivatives"),
    "sa": _one_of("SA", "ShareAlike", "Share Alike"),
}
_CC_ATTRIBUTION = _one_of("CC BY", "Creative Commons Attribution")

# Standard notices declaring which license a work is released under.
NOTICES = (
    Template(
        "mit-notice", "mit", f"under {_optional('the terms of')} the MIT {_LICENSE}"
    ),
    Template(
        "apache-notice",
        "apache-2.0",
        f"Apache {_optional('Software')} {_LICENSE}, {_version(2)}",
    ),
    Template("mozilla-notice", "mpl-2.0", f"Mozilla Public {_LICENSE}, {_version(2)}"),
    *(
        Template(
            f"gpl-{n}-notice",
            f"gpl-{n}.0",
            f"GNU General Public {_LICENSE} {_FSF_CLAUSE} {_version(n)}",
        )
        for n in (2, 3)
    ),
    Template(
        "lgpl-notice",
        "lgpl",
        f"GNU {_one_of('Lesser', 'Library')} General Public {_LICENSE}",
    ),
    Template("agpl-notice", "agpl", f"GNU Affero General Public {_LICENSE}"),
    Template("cc-by-notice", "cc-by", "Creative Commons Attribution"),
    *(
        Template(
            f"cc-by-{variant}-notice",
            f"cc-by-{variant}",
            _CC_ATTRIBUTION + "".join(map(_CC_CONDITIONS.get, variant.split("-"))),
        )
        for variant in ("nc", "nd", "sa", "nc-nd", "nc-sa")
    ),
    Template(
        "cc0-notice",
        "cc0-1.0",
        f"CC0 1.0 {_optional('Universal')} {_optional('Public Domain Dedication')}",
    ),
    Template(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_BSD_TWO_CLAUSES = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED {_optional(f"BY {_HOLDER}")} "AS IS"'

# The grants and conditions of short licenses, which are usually quoted in full.
GRANTS = (
    Template(
        "mit-grant",
        "mit",
        f"""
        Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="work";match=".+">> to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be
        included in all copies or substantial portions of the Software.
        """,
    ),
    Template(
        "isc-grant",
        "isc",
        f"""
        Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.
        """,
    ),
    Template("bsd-2-grant", "bsd-2-clause", f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-grant",
        "bsd-3-clause",
        f"""
        {_BSD_TWO_CLAUSES}
        {_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.
        {_BSD_DISCLAIMER}
        """,
    ),
)

TEMPLATES = PHRASES + NOTICES + GRANTS
