"""License detection rules based on identifiers, URLs, distinctive sentences and names.

Patterns match whole words in normalized text, which is lowercased with punctuation collapsed to a single
space. For example, "Apache-2.0" becomes ``apache 2 0``. Labels follow SPDX identifiers, omitting the
version when the signature does not specify one.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection pattern and its prefilter keywords.

    Every match of ``pattern`` must contain one of the ``|``-separated ``keywords`` at the start of a word.
    A rule without a label reports no license and only suppresses lower-priority matches.
    """

    label: str | None
    keywords: str
    pattern: str
    priority: int
    confidence: float


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GPL = f"general public {_LICENSE}"
_FSF_VERSION_CLAUSE = "as published by the free software foundation (?:either )?version"
_SPDX = f"spdx {_LICENSE} identifier"
_CC_SITE = "creativecommons org licenses"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"

_NEGATIONS = [
    (
        None,
        "public domain",
        "(?:not|never|no longer) (?:yet )?(?:in |part of )?(?:the )?public domain",
    ),
    (
        None,
        "gpl|lgpl|agpl",
        "not (?:licen[cs]ed|released|distributed|covered) (?:under|by) (?:the )?(?:gnu )?[al]?gpl(?:v?[23])?",
    ),
    (
        None,
        "general public",
        f"not (?:licen[cs]ed|released|distributed|covered) (?:under|by) the (?:gnu )?{_GPL}",
    ),
    (
        None,
        "creative commons|cc by",
        "not (?:licen[cs]ed|released|available|covered) (?:under|by) (?:an? |the )?(?:creative commons|cc by)",
    ),
    (
        None,
        "not licen|not released",
        f"not (?:licen[cs]ed|released) under (?:an? |the )?(?:mit|bsd|apache) {_LICENSE}",
    ),
    (None, "gpl|lgpl", "l?gpl(?:v?[23])? (?:in)?compatible"),
    (
        None,
        "compatible|incompatible",
        "(?:in)?compatible with (?:the )?(?:gnu )?l?gpl(?:v?[23])?",
    ),
    (None, "cc by", "cc by (?:e ?mail|mail|fax|default|mistake|accident)"),
]

_SPDX_IDENTIFIERS = [
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only| or later)?"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("agpl-3.0", "gnu org", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-1.1", "apache org", "apache org licenses license 1 1"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("artistic-2.0", "perlfoundation", "perlfoundation org artistic license 2 ?0"),
    ("bsd-2-clause", "opensource org", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cecill", "cecill", "cecill info"),
    ("epl-1.0", "eclipse org", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu org", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gnu org", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu org", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org", "gnu org licenses lgpl 3 0"),
    ("lppl", "latex project", "latex project org lppl"),
    ("mit", "opensource org", "opensource org licenses? mit"),
    ("mit", "mit license", "mit license org"),
    ("mpl-2.0", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil org|openfontlicense", "scripts sil org ofl|openfontlicense org"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
]

_SENTENCES = [
    (
        "0bsd",
        "or without fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "afl-3.0",
        "academic free",
        f"this academic free {_LICENSE} the {_LICENSE} applies to any original work",
    ),
    ("agpl-3.0", "affero", f"affero {_GPL} {_FSF_VERSION_CLAUSE} 3"),
    (
        "agpl-3.0",
        "network server",
        "ensure cooperation with the community in the case of network server software",
    ),
    (
        "apache-1.1",
        "apache",
        "the names? apache (?:and apache software foundation )?must not be used to endorse",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation (?:asf )?under one or more contributor",
    ),
    ("apache-2.0", "apache", f"licensed under the apache {_LICENSE} version 2 0"),
    (
        "artistic",
        "semblance",
        "copyright holder maintains some semblance of artistic control",
    ),
    ("beerware", "buy me a beer", "you can buy me a beer in return"),
    (
        "blueoak-1.0.0",
        "as much permission",
        "gives everyone as much permission to work with this software as possible",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "neither the name",
        "neither the names? of (?:[^ ]+ ){1,12}nor the names of (?:its|their) contributors",
    ),
    (
        "bsd-4-clause",
        "advertising materials",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "person or organization",
        "to any person or organization obtaining a copy of the software and accompanying",
    ),
    (
        "busl-1.1",
        "change date",
        "effective on the change date or the fourth anniversary",
    ),
    (
        "cc0",
        "waived all",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("cddl", "cddl", "cddl header (?:start|end)"),
    (
        "cecill",
        "cecill",
        f"governed by the cecill (?:[bc] )?{_LICENSE} under french law",
    ),
    (
        "commons-clause",
        "right to sell",
        f"the {_LICENSE} does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted or managed",
        "may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "fsfap",
        "without royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "gfdl",
        "invariant sections",
        "with no invariant sections (?:with )?no front cover texts",
    ),
    ("gpl-1.0", "general public", f"gnu {_GPL} {_FSF_VERSION_CLAUSE} 1"),
    ("gpl-2.0", "general public", f"gnu {_GPL} {_FSF_VERSION_CLAUSE} 2"),
    ("gpl-3.0", "general public", f"gnu {_GPL} {_FSF_VERSION_CLAUSE} 3"),
    ("gpl-3.0", "copyleft", f"gnu {_GPL} is a free copyleft {_LICENSE} for software"),
    (
        "hpnd",
        "and without fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "or without fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    ("json", "good not evil", "the software shall be used for good not evil"),
    ("lgpl-2.0", "library general", f"library {_GPL} {_FSF_VERSION_CLAUSE} 2"),
    ("lgpl-2.1", "lesser", f"lesser {_GPL} {_FSF_VERSION_CLAUSE} 2 1"),
    ("lgpl-3.0", "lesser", f"lesser {_GPL} {_FSF_VERSION_CLAUSE} 3"),
    (
        "mit",
        "hereby granted",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "ms-pl",
        "governs use",
        f"this {_LICENSE} governs use of the accompanying software",
    ),
    (
        "ofl",
        "font software",
        "neither the font software nor any of its individual components",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php-3.01", "php", "this product includes php software freely available"),
    (
        "postgresql",
        "written agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "unauthori",
        "unauthori[sz]ed (?:copying|use|reproduction) (?:[^ ]+ ){0,10}is (?:strictly )?prohibited",
    ),
    (
        "psf-2.0",
        "python software",
        f"this {_LICENSE} agreement is between the python software foundation",
    ),
    (
        "public-domain",
        "disclaims copyright",
        "the author disclaims copyright to this source code",
    ),
    (
        "public-domain",
        "united states",
        "is a work of the united states (?:federal )?government",
    ),
    (
        "reserved",
        "no part of",
        "no part of this (?:book|publication|work|document|website) may be (?:reproduced|copied)",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "vim",
        "copies of vim",
        "no restrictions on distributing unmodified copies of vim",
    ),
    (
        "x11",
        "x consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
]

_EXACT_NAMES = [
    (
        "afl-2.1",
        "academic free|afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}2 1",
    ),
    (
        "afl-3.0",
        "academic free|afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0",
    ),
    ("agpl-3.0", "affero", f"affero (?:{_GPL}|gpl) {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"agpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache ?{_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?|(?:{_LICENSE}|under) apache ?{_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apsl-2.0",
        "apple public|apsl",
        f"(?:apple public source {_LICENSE}|apsl) {_VERSION_PREFIX}2 0",
    ),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd|freebsd", f"(?:simplified |free)bsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("0bsd", "bsd|0bsd", "0bsd|bsd zero clause|zero clause bsd"),
    (
        "bsl-1.0",
        "boost software",
        f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?",
    ),
    (
        "busl-1.1",
        "business source|busl",
        f"(?:business source {_LICENSE}|busl) {_VERSION_PREFIX}1 1",
    ),
    ("cc-by", "cc by", "cc by [1-4] [05]"),
    ("cc-by", "creative commons", _CC),
    ("cc-by-nc", "cc by", "cc by nc"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {_NC}"),
    ("cc-by-nc-nd", "cc by", "cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-nd", "attribution", f"(?:creative commons )?attribution {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa"),
    ("cc-by-nc-sa", "attribution", f"(?:creative commons )?attribution {_NC} {_SA}"),
    ("cc-by-nd", "cc by", "cc by nd"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {_ND}"),
    ("cc-by-sa", "cc by", "cc by sa"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {_SA}"),
    ("cc-by", "namensnennung", "namensnennung [1-4] [05]"),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "attribution",
        "(?:creative commons )?attribution pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-nd",
        "attribution",
        "(?:creative commons )?attribution pas de modifications?",
    ),
    (
        "cc-by-sa",
        "attribution",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    ("cc-by", "atribución|reconocimiento", "(?:atribución|reconocimiento) [1-4] [05]"),
    (
        "cc-by-nc",
        "atribución|reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nd",
        "atribución|reconocimiento",
        "(?:atribución|reconocimiento) sin ?(?:obras? ?)?derivadas?",
    ),
    (
        "cc-by-sa",
        "atribución|reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc0",
        "cc0|cc zero|creative commons",
        "(?:cc0|cc zero|creative commons zero)(?: 1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    (
        "cddl-1.0",
        "cddl|common development",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "cddl|common development",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "cdla-permissive",
        "cdla|community data",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "cdla|community data",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("cecill-2.1", "cecill", f"cecill {_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "cpl-1.0",
        "common public|cpl",
        f"(?:common public {_LICENSE}|cpl) {_VERSION_PREFIX}1 0",
    ),
    (
        "dl-de-by-2.0",
        "datenlizenz|dl de",
        "datenlizenz deutschland namensnennung(?: version)? 2 0|dl de by 2 0",
    ),
    (
        "ecl-2.0",
        "educational community|ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION_PREFIX}2 0",
    ),
    (
        "elastic-2.0",
        "elastic licen|elv2",
        f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?|elv2",
    ),
    (
        "epl-1.0",
        "eclipse public|epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse public|epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    (
        "etalab-2.0",
        "licence ouverte|etalab",
        f"(?:licence ouverte|etalab) {_VERSION_PREFIX}2 0",
    ),
    (
        "eupl-1.1",
        "union public|eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "union public|eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.2",
        "free documentation|gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "free documentation|gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    ("gpl-2.0", "general public", f"{_GPL} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "general public", f"version 2 of the gnu {_GPL}"),
    ("gpl-2.0", "gpl", f"gpl ?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "general public", f"{_GPL} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "general public", f"version 3 of the gnu {_GPL}"),
    ("gpl-3.0", "gpl", f"gpl ?{_VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-2.0",
        "library general|lesser|lgpl",
        f"(?:(?:library|lesser) {_GPL} |lgpl ?){_VERSION_PREFIX}2(?: 0)?",
    ),
    ("lgpl-2.1", "lesser", f"lesser (?:{_GPL}|gpl) (?:lgpl )?{_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"lgpl ?{_VERSION_PREFIX}2 1"),
    (
        "lgpl-3.0",
        "lesser",
        f"lesser (?:{_GPL}|gpl) (?:lgpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl", f"lgpl ?{_VERSION_PREFIX}3(?: 0)?"),
    (
        "lppl-1.3",
        "latex project|lppl",
        f"(?:latex project public {_LICENSE}|lppl) (?:either )?{_VERSION_PREFIX}1 3[a-c]?",
    ),
    ("mit-0", "mit no attribution|mit 0", f"mit no attribution|mit 0 {_LICENSE}"),
    (
        "mpl-1.1",
        "mozilla public|mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla public|mpl",
        f"(?:mozilla public {_LICENSE} |mpl ?){_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan ?(?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "odbl-1.0",
        "open database|odbl",
        f"(?:open database {_LICENSE}|odbl) {_VERSION_PREFIX}1 0",
    ),
    ("ofl-1.1", "open font|ofl ", f"(?:open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1"),
    (
        "ogl-uk-3.0",
        "open government|ogl ",
        f"(?:open government licence|ogl(?: uk)?) {_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "osl-3.0",
        "open software|osl ",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0",
    ),
    (
        "php-3.01",
        "php licen",
        f"php {_LICENSE} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    (
        "psf-2.0",
        "python software|psf",
        f"(?:python software foundation|psf) {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "sspl-1.0",
        "server side public|sspl",
        f"(?:server side public {_LICENSE} |sspl ?){_VERSION_PREFIX}1(?: 0)?",
    ),
    (
        "upl-1.0",
        "universal permissive|upl ",
        f"(?:universal permissive {_LICENSE}|upl) {_VERSION_PREFIX}1 0",
    ),
    (
        "zpl-2.1",
        "zope public|zpl",
        f"(?:zope public {_LICENSE}|zpl) {_VERSION_PREFIX}2 1",
    ),
]

_NAMES = [
    ("afl", "academic free", f"academic free {_LICENSE}"),
    ("agpl", "affero|agpl", f"(?:gnu )?(?:affero (?:{_GPL}|gpl)|agpl)"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}d?"),
    ("apsl", "apple public", f"apple public source {_LICENSE}"),
    (
        "artistic",
        "artistic",
        f"(?:perl|under the(?: terms of the)?) artistic {_LICENSE}",
    ),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("beerware", "beer", f"beer ?ware {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("busl", "business source", f"business source {_LICENSE}"),
    ("cddl", "common development", f"common development and distribution {_LICENSE}"),
    ("cecill", "cecill", f"cecill {_LICENSE}|{_LICENSE} cecill"),
    ("commons-clause", "commons clause", "commons clause"),
    ("cpal", "common public", f"common public attribution {_LICENSE}"),
    ("cpol", "code project", f"code project open {_LICENSE}"),
    (
        "creative-commons",
        "creative commons",
        f"creative commons (?:{_LICENSE}|lizenz)|licenc(?:e|ia) creative commons",
    ),
    ("curl", "curl licen", f"curl {_LICENSE}"),
    ("edl", "eclipse distribution", f"eclipse distribution {_LICENSE}"),
    ("epl", "eclipse public", f"eclipse public {_LICENSE}"),
    ("erlpl", "erlang public", f"erlang public {_LICENSE}"),
    ("eupl", "union public|eupl", f"european union public {_LICENSE}|eupl"),
    ("fal", "free art|art libre", f"free art {_LICENSE}|licence art libre"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    (
        "gfdl",
        "free documentation|gfdl|gnu fdl",
        f"gnu free documentation {_LICENSE}|gfdl|gnu fdl",
    ),
    (
        "gpl",
        "general public|gpl",
        f"gnu (?:{_GPL}|gpl)|gpl {_LICENSE}d?|under (?:the )?gpl",
    ),
    (
        "gpl",
        "publique générale|pública general",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("ipl", "ibm public", f"ibm public {_LICENSE}"),
    ("isc", "isc licen", f"isc {_LICENSE}d?"),
    (
        "lgpl",
        "lesser|library general|lgpl",
        f"(?:gnu )?(?:(?:lesser|library) {_GPL}|lesser gpl|lgpl)",
    ),
    ("lppl", "latex project", f"latex project public {_LICENSE}"),
    (
        "mit",
        "mit licen|mit style|expat licen|mit lizenz",
        f"(?:mit|mit style|expat) {_LICENSE}d?|unter der mit lizenz",
    ),
    ("mit", "license mit|licence mit|licencia mit", f"(?:{_LICENSE}|licencia) mit"),
    ("mpl", "mozilla public", f"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft public|ms pl", f"microsoft public {_LICENSE}|ms pl"),
    ("ms-rl", "microsoft reciprocal|ms rl", f"microsoft reciprocal {_LICENSE}|ms rl"),
    ("nasa", "nasa open", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("npl", "netscape public", f"netscape public {_LICENSE}"),
    ("odbl", "open database|odbl", f"open database {_LICENSE}|odbl"),
    (
        "odc-by",
        "open data commons|odc by",
        f"open data commons attribution {_LICENSE}|odc by",
    ),
    ("ofl", "open font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl", "open government", f"open government {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    (
        "openrail",
        "openrail|open rail",
        f"open ?rail (?:[dms] )?{_LICENSE}|(?:creativeml|bigscience) open ?rail",
    ),
    ("openssl", "openssl|ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("opl", "open publication", f"open publication {_LICENSE}"),
    ("pddl", "public domain", f"public domain dedication (?:and )?{_LICENSE}"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|small business|free trial)",
    ),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("proprietary", "end user", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("psf", "python software", f"python software foundation {_LICENSE}"),
    (
        "public-domain",
        "public domain",
        "(?:released|placed|dedicated|is|are) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "gemeinfrei|domaine public|dominio público",
        "ist gemeinfrei|dans le domaine public|(?:de|en el) dominio público",
    ),
    ("qpl", "q public", f"q public {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}|under the same terms as ruby"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("spl", "sun public", f"sun public {_LICENSE}"),
    ("sspl", "server side public", f"server side public {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document|software and document) (?:notice and )?{_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
]

_HINTS = [
    ("copyright", "copyright|©", "(?:copyright (?:c |© ?)?|© ?)(?:19|20)[0-9]{2}"),
    (
        "no-derivatives",
        "derivative works",
        "no derivative works (?:are )?(?:allowed|permitted)",
    ),
    (
        "no-redistribution",
        "redistribut",
        "(?:do not|may not be|must not be) (?:copy or |copied or )?redistributed?",
    ),
    (
        "no-training",
        "train",
        "(?:may|must|shall) not be used (?:to train|for training) (?:any )?(?:ai|machine learning|language models?)",
    ),
    (
        "non-commercial",
        "commercial|noncommercial",
        f"for {_NC} (?:use|purposes) only|not for commercial use",
    ),
    ("personal-use", "personal use", "for personal use only"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("reserved", "alle rechte", "alle rechte vorbehalten"),
    ("reserved", "tous droits", "tous droits r[ée]serv[ée]s"),
    ("reserved", "derechos reservados", "todos los derechos reservados"),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "direitos reservados", "todos os direitos reservados"),
    ("reserved", "alle rechten", "alle rechten voorbehouden"),
    ("some-rights-reserved", "some rights", "some rights reserved"),
]

_PLAIN_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# These three phrases are counted even when a more specific rule suppresses them. They come first in RULES.
BASE_RULES = tuple(
    Rule(label, phrase, phrase, 1, 0.5) for phrase, label in _PLAIN_PHRASES.items()
)
RULES = (
    *BASE_RULES,
    *(Rule(*signature, priority=6, confidence=0.0) for signature in _NEGATIONS),
    *(Rule(*signature, priority=5, confidence=1.0) for signature in _SPDX_IDENTIFIERS),
    *(Rule(*signature, priority=4, confidence=0.95) for signature in _SENTENCES),
    *(Rule(*signature, priority=3, confidence=0.85) for signature in _EXACT_NAMES),
    *(Rule(*signature, priority=2, confidence=0.7) for signature in _NAMES),
    *(Rule(*signature, priority=1, confidence=0.5) for signature in _HINTS),
)
