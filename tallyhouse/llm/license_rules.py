"""Signatures for detecting license notices, based on public license names, identifiers and boilerplate text.

A signature is a regular expression over normalized text: lowercased words joined by single spaces, with all ASCII
punctuation removed (``Version 2.0`` becomes ``version 2 0``). UPPERCASE words in a pattern are prefilter keywords. They
match in lowercase like the rest, but the signature only runs on texts that contain all of them, so a keyword must
appear as a whole word in every match. If detections of equal priority have the same span, the first signature wins.
"""

import re
from dataclasses import dataclass

# Priorities, lowest to highest: a generic hint, a license family, a specific version, a variant that extends a
# version's wording, and a statement that the license does not apply.
HINT, FAMILY, VERSION, VARIANT, DENIAL = range(5)


@dataclass(frozen=True)
class Signature:
    """A pattern and its label. Unlabeled signatures only suppress other matches; pinned ones are never suppressed."""

    label: str | None
    priority: int
    pattern: str
    pinned: bool = False

    @property
    def keywords(self) -> list[str]:
        return sorted(
            {
                word.lower()
                for word in re.findall(r"\b[0-9]*[A-Z][A-Z0-9]*\b", self.pattern)
            }
        )

    @property
    def regex(self) -> str:
        return self.pattern.lower()


# Regex fragments shared by multiple signatures.
_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v |v)?"
_PUBLISHER = "(?:as published by the free software foundation )?"
_OR_LATER = "(?:or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?)"
_GPL = f"(?:gnu )?GENERAL PUBLIC {_LICENSE}(?: gpl)?"
_LGPL = f"(?:gnu )?LESSER (?:general )?PUBLIC {_LICENSE}(?: lgpl)?"
_AGPL = f"(?:gnu )?AFFERO (?:general public {_LICENSE}|gpl)(?: agpl)?"
_GFDL = f"(?:gnu )?FREE DOCUMENTATION {_LICENSE}"
_CC_BY = "CREATIVE COMMONS ATTRIBUTION"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_GRANT_VERBS = (
    "(?:licen[cs]ed|released|distributed|published|available|provided|offered)"
)

_SIGNATURES: list[tuple[str | None, int, list[str]]] = [
    (
        None,
        DENIAL,
        [
            f"NOT {_GRANT_VERBS} UNDER (?:the terms of )?(?:the |an? )?[^ ]+",
            f"no LONGER {_GRANT_VERBS} UNDER (?:the terms of )?(?:the |an? )?[^ ]+",
            "NOT COVERED by (?:the |an? )?[^ ]+",
            "INCOMPATIBLE with (?:the )?[^ ]+",
            "NOT in the public DOMAIN",
        ],
    ),
    # MIT and MIT-style licenses.
    ("mit-0", VARIANT, ["MIT no ATTRIBUTION", "IDENTIFIER MIT 0", f"MIT 0 {_LICENSE}"]),
    (
        "x11",
        VARIANT,
        [
            f"(?:mit )?X11 {_LICENSE}",
            "the name of the x CONSORTIUM shall not be used in ADVERTISING",
        ],
    ),
    (
        "mit",
        VERSION,
        [
            "MIT LICENSE",
            "MIT LICENCE",
            "MIT LICENSED",
            "LICENSE MIT",
            "IDENTIFIER MIT",
            f"{_GRANT_VERBS} UNDER (?:the )?MIT",
            f"EXPAT {_LICENSE}",
            "OPENSOURCE org licenses? MIT",
            "permission is HEREBY granted free of charge to any person OBTAINING a copy of this software",
            "UNTER der MIT LIZENZ",
            "SOUS (?:la )?LICENCE MIT",
            "LICENCIA MIT",
        ],
    ),
    (
        "isc",
        VERSION,
        [
            f"ISC {_LICENSE}",
            f"(?:identifier|{_LICENSE}) ISC",
            "DISTRIBUTE this software for any purpose with or without fee is HEREBY granted provided that",
        ],
    ),
    ("ncsa", VARIANT, [f"ILLINOIS NCSA open source {_LICENSE}", "IDENTIFIER NCSA"]),
    # Apache.
    (
        "apache-2-llvm",
        VARIANT,
        [f"APACHE (?:{_LICENSE} )?{_VERSION_PREFIX}2 0 with LLVM exceptions?"],
    ),
    (
        "apache-2",
        VERSION,
        [
            f"APACHE (?:software |public )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
            f"APACHE {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?",
            f"(?:identifier|{_LICENSE}|licencia|under|under the) APACHE {_VERSION_PREFIX}2(?: 0)?",
            "APACHE org LICENSES license 2 0",
            f"APACHE LIZENZ {_VERSION_PREFIX}2(?: 0)?",
            f"{_LICENSE} ASL 2 0",
        ],
    ),
    (
        "apache-1.1",
        VERSION,
        [
            f"APACHE (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1",
            "IDENTIFIER APACHE 1 1",
        ],
    ),
    (
        "apache-1.0",
        VERSION,
        [
            f"APACHE (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0",
            "IDENTIFIER APACHE 1 0",
        ],
    ),
    (
        "apache",
        FAMILY,
        [
            f"APACHE (?:software )?{_LICENSE}",
            "LICENSED to the APACHE software foundation",
        ],
    ),
    # BSD.
    ("0bsd", VARIANT, ["0BSD", "ZERO CLAUSE BSD", "BSD ZERO CLAUSE"]),
    ("bsd-2-clause-patent", VARIANT, ["BSD 2 CLAUSE (?:plus )?PATENT"]),
    ("bsd-3-clause-clear", VARIANT, ["BSD 3 CLAUSE CLEAR", f"CLEAR BSD {_LICENSE}"]),
    (
        "bsd-4-clause",
        VERSION,
        [
            "BSD (?:4|four) CLAUSE",
            "(?:4|four) CLAUSE BSD",
            f"ORIGINAL BSD {_LICENSE}",
            "all ADVERTISING materials MENTIONING features or use of this software",
        ],
    ),
    (
        "bsd-3-clause",
        VERSION,
        [
            "BSD (?:3|three) CLAUSE",
            "(?:3|three) CLAUSE BSD",
            f"(?:new|revised|modified) BSD {_LICENSE}",
            "be used to ENDORSE or PROMOTE products derived from this software without specific prior written permission",
        ],
    ),
    (
        "bsd-2-clause",
        VERSION,
        [
            "BSD (?:2|two) CLAUSE",
            "(?:2|two) CLAUSE BSD",
            f"SIMPLIFIED BSD {_LICENSE}",
            f"FREEBSD {_LICENSE}",
        ],
    ),
    ("bsd-1-clause", VERSION, ["BSD (?:1|one) CLAUSE"]),
    (
        "bsd",
        FAMILY,
        [
            f"BSD (?:style |like )?{_LICENSE}d?",
            f"{_LICENSE} BSD",
            "REDISTRIBUTION and use in source and BINARY forms with or without modification are permitted",
        ],
    ),
    # GNU. Longer names contain the shorter ones, so their matches suppress the shorter matches.
    (
        "agpl-3-or-later",
        VARIANT,
        [
            f"{_AGPL} {_PUBLISHER}(?:either )?{_VERSION_PREFIX}3(?: 0)?(?: of the {_LICENSE})? {_OR_LATER}",
            f"AGPL {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
            f"AGPLV3 {_OR_LATER}",
        ],
    ),
    (
        "agpl-3",
        VERSION,
        [
            f"{_AGPL} {_PUBLISHER}{_VERSION_PREFIX}3(?: 0)?",
            f"AGPL {_VERSION_PREFIX}3(?: 0)?",
            "AGPLV3",
            f"version 3 of the {_AGPL}",
        ],
    ),
    (
        "agpl-1",
        VERSION,
        [f"{_AGPL} {_VERSION_PREFIX}1(?: 0)?", f"AGPL {_VERSION_PREFIX}1 0"],
    ),
    ("agpl", FAMILY, [_AGPL, "(?:gnu|under|under the|licenses?) AGPL"]),
    (
        "lgpl-3-or-later",
        VARIANT,
        [
            f"{_LGPL} {_PUBLISHER}(?:either )?{_VERSION_PREFIX}3(?: 0)?(?: of the {_LICENSE})? {_OR_LATER}",
            f"LGPL {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
            f"LGPLV3 {_OR_LATER}",
        ],
    ),
    (
        "lgpl-2.1-or-later",
        VARIANT,
        [
            f"{_LGPL} {_PUBLISHER}(?:either )?{_VERSION_PREFIX}2 1(?: of the {_LICENSE})? {_OR_LATER}",
            f"LGPL {_VERSION_PREFIX}2 1 {_OR_LATER}",
            f"LGPLV2 1 {_OR_LATER}",
        ],
    ),
    (
        "lgpl-2-or-later",
        VARIANT,
        [
            f"LIBRARY GENERAL PUBLIC {_LICENSE} {_PUBLISHER}(?:either )?{_VERSION_PREFIX}2(?: 0)?(?: of the {_LICENSE})? {_OR_LATER}",
            f"LGPL {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
        ],
    ),
    (
        "lgpl-3",
        VERSION,
        [
            f"{_LGPL} {_PUBLISHER}{_VERSION_PREFIX}3(?: 0)?",
            f"LGPL {_VERSION_PREFIX}3(?: 0)?",
            "LGPLV3",
            f"version 3 of the {_LGPL}",
        ],
    ),
    (
        "lgpl-2.1",
        VERSION,
        [
            f"{_LGPL} {_PUBLISHER}{_VERSION_PREFIX}2 1",
            f"LGPL {_VERSION_PREFIX}2 1",
            "LGPLV2 1",
            f"version 2 1 of the {_LGPL}",
        ],
    ),
    (
        "lgpl-2",
        VERSION,
        [
            f"LIBRARY GENERAL PUBLIC {_LICENSE}(?: {_PUBLISHER}{_VERSION_PREFIX}2(?: 0)?)?",
            f"LGPL {_VERSION_PREFIX}2(?: 0)?",
        ],
    ),
    (
        "lgpl",
        FAMILY,
        [_LGPL, "(?:gnu|under|under the|licenses?) LGPL", "gnu LESSER GPL"],
    ),
    (
        "gpl-2-classpath",
        VARIANT,
        [
            f"GPL {_VERSION_PREFIX}2(?: 0)?(?: only)? with (?:the )?CLASSPATH exception",
            "GPLV2 with (?:the )?CLASSPATH exception",
        ],
    ),
    (
        "gpl-3-or-later",
        VARIANT,
        [
            f"{_GPL} {_PUBLISHER}(?:either )?{_VERSION_PREFIX}3(?: 0)?(?: of the {_LICENSE})? {_OR_LATER}",
            f"GPL {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
            f"GPLV3 {_OR_LATER}",
        ],
    ),
    (
        "gpl-2-or-later",
        VARIANT,
        [
            f"{_GPL} {_PUBLISHER}(?:either )?{_VERSION_PREFIX}2(?: 0)?(?: of the {_LICENSE})? {_OR_LATER}",
            f"GPL {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
            f"GPLV2 {_OR_LATER}",
        ],
    ),
    (
        "gpl-3",
        VERSION,
        [
            f"{_GPL} {_PUBLISHER}{_VERSION_PREFIX}3(?: 0)?",
            f"GPL {_VERSION_PREFIX}3(?: 0)?",
            "GPLV3",
            f"version 3 of the {_GPL}",
        ],
    ),
    (
        "gpl-2",
        VERSION,
        [
            f"{_GPL} {_PUBLISHER}{_VERSION_PREFIX}2(?: 0)?",
            f"GPL {_VERSION_PREFIX}2(?: 0)?",
            "GPLV2",
            f"version 2 of the {_GPL}",
        ],
    ),
    (
        "gpl-1",
        VERSION,
        [
            f"{_GPL} {_PUBLISHER}(?:either )?{_VERSION_PREFIX}1(?: 0)?",
            f"GPL {_VERSION_PREFIX}1 0",
        ],
    ),
    (
        "gpl",
        FAMILY,
        [
            _GPL,
            "(?:gnu|under|under the|licenses?) GPL",
            f"GPL {_LICENSE}d?",
            "LICENCE PUBLIQUE générale GNU",
            "LICENCIA pública GENERAL (?:de )?GNU",
        ],
    ),
    (
        "gfdl-1.3",
        VERSION,
        [f"{_GFDL} {_VERSION_PREFIX}1 3", f"GFDL {_VERSION_PREFIX}1 3"],
    ),
    (
        "gfdl-1.2",
        VERSION,
        [f"{_GFDL} {_VERSION_PREFIX}1 2", f"GFDL {_VERSION_PREFIX}1 2"],
    ),
    (
        "gfdl-1.1",
        VERSION,
        [f"{_GFDL} {_VERSION_PREFIX}1 1", f"GFDL {_VERSION_PREFIX}1 1"],
    ),
    ("gfdl", FAMILY, [_GFDL, "under (?:the )?GFDL", "GNU (?:org licenses )?FDL"]),
    # Weak copyleft.
    (
        "mpl-2",
        VERSION,
        [
            f"MOZILLA PUBLIC {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
            f"MPL {_VERSION_PREFIX}2 0",
            "MPLV2",
        ],
    ),
    (
        "mpl-1.1",
        VERSION,
        [
            f"MOZILLA PUBLIC {_LICENSE} {_VERSION_PREFIX}1 1",
            f"MPL {_VERSION_PREFIX}1 1",
        ],
    ),
    ("mpl", FAMILY, [f"MOZILLA PUBLIC {_LICENSE}", "MOZILLA org MPL"]),
    (
        "epl-2",
        VERSION,
        [
            f"ECLIPSE PUBLIC {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
            f"EPL {_VERSION_PREFIX}2 0",
            "ECLIPSE org legal EPL v20",
        ],
    ),
    (
        "epl-1",
        VERSION,
        [
            f"ECLIPSE PUBLIC {_LICENSE} {_VERSION_PREFIX}1(?: 0)?",
            f"EPL {_VERSION_PREFIX}1 0",
            "ECLIPSE org legal EPL v10",
        ],
    ),
    ("epl", FAMILY, [f"ECLIPSE PUBLIC {_LICENSE}"]),
    (
        "eupl-1.2",
        VERSION,
        [
            f"EUROPEAN UNION PUBLIC {_LICENSE} (?:eupl )?{_VERSION_PREFIX}1 2",
            f"EUPL {_VERSION_PREFIX}1 2",
        ],
    ),
    (
        "eupl-1.1",
        VERSION,
        [
            f"EUROPEAN UNION PUBLIC {_LICENSE} (?:eupl )?{_VERSION_PREFIX}1 1",
            f"EUPL {_VERSION_PREFIX}1 1",
        ],
    ),
    ("eupl", FAMILY, [f"EUROPEAN UNION PUBLIC {_LICENSE}", "under the EUPL"]),
    (
        "cddl",
        VERSION,
        [
            f"COMMON DEVELOPMENT and DISTRIBUTION {_LICENSE}",
            f"CDDL {_VERSION_PREFIX}1 [01]",
            "CDDL HEADER start",
        ],
    ),
    ("cpl-1", VERSION, [f"COMMON PUBLIC {_LICENSE}", "IDENTIFIER CPL 1 0"]),
    ("cpal-1", VERSION, [f"COMMON PUBLIC ATTRIBUTION {_LICENSE}", "CPAL 1 0"]),
    (
        "osl",
        VERSION,
        [f"OPEN SOFTWARE {_LICENSE} {_VERSION_PREFIX}[123] [01]", "OSL [123] [01]"],
    ),
    ("cecill-b", VARIANT, ["CECILL b"]),
    ("cecill-c", VARIANT, ["CECILL c"]),
    (
        "cecill",
        VERSION,
        [
            f"CECILL (?:free software )?{_LICENSE}",
            "LICENCE CECILL",
            f"CECILL {_VERSION_PREFIX}[12] [01]",
        ],
    ),
    (
        "ms-pl",
        VERSION,
        [f"MICROSOFT PUBLIC {_LICENSE}", "(?:identifier|under the) MS PL"],
    ),
    (
        "ms-rl",
        VERSION,
        [f"MICROSOFT RECIPROCAL {_LICENSE}", "(?:identifier|under the) MS RL"],
    ),
    ("apsl", VERSION, [f"APPLE PUBLIC SOURCE {_LICENSE}", "APSL [12] [012]"]),
    ("qpl", VERSION, [f"Q PUBLIC {_LICENSE}", "QPL 1 0"]),
    ("lppl", VERSION, [f"LATEX PROJECT PUBLIC {_LICENSE}", "LPPL 1 [0-3][a-c]?"]),
    ("sleepycat", VERSION, [f"SLEEPYCAT {_LICENSE}"]),
    # Other permissive licenses.
    (
        "artistic-2",
        VERSION,
        [f"ARTISTIC {_LICENSE} {_VERSION_PREFIX}2(?: 0)?", "IDENTIFIER ARTISTIC 2 0"],
    ),
    (
        "artistic-1",
        VERSION,
        [
            f"ARTISTIC {_LICENSE} {_VERSION_PREFIX}1(?: 0)?",
            f"PERL ARTISTIC {_LICENSE}",
            "under the same terms as PERL ITSELF",
        ],
    ),
    ("afl", VERSION, [f"ACADEMIC FREE {_LICENSE}", "IDENTIFIER AFL [123] [012]"]),
    (
        "bsl-1",
        VERSION,
        [f"BOOST SOFTWARE {_LICENSE}", "BSL 1 0", "BOOST org LICENSE 1 0"],
    ),
    (
        "zlib",
        VERSION,
        [
            f"ZLIB (?:libpng )?{_LICENSE}",
            "IDENTIFIER ZLIB",
            "the origin of this software must not be MISREPRESENTED",
        ],
    ),
    (
        "psf",
        VERSION,
        [f"PYTHON SOFTWARE FOUNDATION {_LICENSE}", f"PSF (?:{_LICENSE}|2 0)"],
    ),
    ("php", VERSION, [f"the PHP {_LICENSE}", "IDENTIFIER PHP 3 01?"]),
    ("ruby", VERSION, [f"the RUBY {_LICENSE}", "under the same terms as RUBY ITSELF"]),
    ("postgresql", VERSION, [f"POSTGRESQL {_LICENSE}", "IDENTIFIER POSTGRESQL"]),
    (
        "openssl",
        VERSION,
        [f"OPENSSL {_LICENSE}", "includes software DEVELOPED by the OPENSSL project"],
    ),
    ("openldap", VERSION, [f"OPENLDAP public {_LICENSE}"]),
    ("curl", VERSION, [f"the CURL {_LICENSE}", "IDENTIFIER CURL"]),
    ("vim", VERSION, [f"the VIM {_LICENSE}"]),
    (
        "w3c",
        VERSION,
        [f"W3C (?:software )?(?:notice )?(?:and )?(?:document )?{_LICENSE}"],
    ),
    ("unicode", VERSION, [f"UNICODE (?:inc )?{_LICENSE}", "UNICODE DFS 201[56]"]),
    ("upl-1", VERSION, [f"UNIVERSAL PERMISSIVE {_LICENSE}", "UPL 1 0"]),
    ("ecl", VERSION, [f"EDUCATIONAL COMMUNITY {_LICENSE}", "IDENTIFIER ECL [12] 0"]),
    ("zpl", VERSION, [f"ZOPE public {_LICENSE}", "ZPL 2 [01]"]),
    ("blueoak-1", VERSION, [f"BLUE OAK model {_LICENSE}", "BLUEOAK 1 0 0"]),
    (
        "mulan-psl",
        VERSION,
        [f"MULAN (?:permissive software {_LICENSE}|psl)", "MULANPSL [12] 0"],
    ),
    ("json", VARIANT, ["the SOFTWARE shall be used for good not EVIL"]),
    ("beerware", VERSION, [f"BEER WARE {_LICENSE}", "BEERWARE"]),
    ("wtfpl", VERSION, ["WTFPL", f"do what the [^ ]+ you WANT to PUBLIC {_LICENSE}"]),
    (
        "ofl",
        VERSION,
        [f"(?:sil )?OPEN FONT {_LICENSE}", "OFL 1 [01]", "SIL (?:org )?OFL"],
    ),
    ("cern-ohl", VERSION, [f"CERN OPEN HARDWARE {_LICENSE}", "CERN OHL"]),
    # Creative Commons. Longer names contain the shorter ones.
    (
        "cc-by-nc-nd",
        VERSION,
        [
            "CC BY NC ND",
            f"{_CC_BY} {_NC} {_ND}",
            "CREATIVECOMMONS org licenses by nc nd",
            "NAMENSNENNUNG nicht ?kommerziell keine ?bearbeitung(?:en)?",
        ],
    ),
    (
        "cc-by-nc-sa",
        VERSION,
        [
            "CC BY NC SA",
            f"{_CC_BY} {_NC} {_SA}",
            "CREATIVECOMMONS org licenses by nc sa",
            "NAMENSNENNUNG nicht ?kommerziell weitergabe unter gleichen bedingungen",
        ],
    ),
    (
        "cc-by-nc",
        VERSION,
        [
            f"{_CC_BY} {_NC}",
            "CREATIVECOMMONS org licenses by nc",
            "NAMENSNENNUNG nicht ?kommerziell",
            "(?:creative commons )?ATTRIBUTION pas d[ ’]utilisation COMMERCIALE",
            "CREATIVE COMMONS (?:atribución|reconocimiento) no ?comercial",
        ],
    ),
    (
        "cc-by-nd",
        VERSION,
        [
            "CC BY ND",
            f"{_CC_BY} {_ND}",
            "CREATIVECOMMONS org licenses by nd",
            "NAMENSNENNUNG keine ?bearbeitung(?:en)?",
        ],
    ),
    (
        "cc-by-sa",
        VERSION,
        [
            "CC BY SA",
            f"{_CC_BY} {_SA}",
            "CREATIVECOMMONS org licenses by sa",
            "NAMENSNENNUNG weitergabe unter gleichen bedingungen",
            "(?:creative commons )?ATTRIBUTION PARTAGE dans les mêmes conditions",
            "CREATIVE COMMONS (?:atribución|reconocimiento) compartir ?igual",
        ],
    ),
    (
        "cc-by",
        VERSION,
        [
            "CC BY(?= [1-4] [05] | licen[cs]e)",
            f"(?:under|under an?|under the|{_LICENSE}) CC BY(?! (?:nc|nd|sa) )",
            _CC_BY,
            "CREATIVECOMMONS org licenses by",
            "CREATIVE COMMONS (?:atribución|reconocimiento)",
        ],
    ),
    (
        "cc0",
        VERSION,
        ["CC0", "CREATIVE COMMONS ZERO", "CREATIVECOMMONS org PUBLICDOMAIN zero"],
    ),
    (
        "cc",
        FAMILY,
        [
            f"CREATIVE COMMONS (?:public )?(?:{_LICENSE}|lizenz)",
            "(?:licence|licencia) CREATIVE COMMONS",
        ],
    ),
    # Data and public-sector licenses.
    ("odbl", VERSION, [f"OPEN DATABASE {_LICENSE}", "ODBL"]),
    ("odc-by", VERSION, [f"OPEN DATA COMMONS ATTRIBUTION {_LICENSE}", "ODC BY"]),
    (
        "pddl",
        VERSION,
        [f"PUBLIC DOMAIN DEDICATION and {_LICENSE}", "(?:odc|identifier) PDDL"],
    ),
    (
        "cdla-permissive",
        VERSION,
        ["CDLA PERMISSIVE", f"COMMUNITY data {_LICENSE} agreement PERMISSIVE"],
    ),
    (
        "cdla-sharing",
        VERSION,
        ["CDLA SHARING", f"COMMUNITY data {_LICENSE} AGREEMENT SHARING"],
    ),
    ("ogl", VERSION, [f"OPEN GOVERNMENT {_LICENSE}", "OGL UK [123] 0"]),
    ("etalab", VERSION, ["LICENCE OUVERTE", "ETALAB 2 0"]),
    ("dl-de", VERSION, ["DATENLIZENZ DEUTSCHLAND", "DL DE (?:by|zero) 2 0"]),
    ("free-art", VERSION, [f"FREE ART {_LICENSE}", "LICENCE art LIBRE"]),
    # Source-available and model licenses.
    ("busl-1.1", VERSION, [f"BUSINESS SOURCE {_LICENSE}", "BUSL 1 1"]),
    ("sspl", VERSION, [f"SERVER SIDE PUBLIC {_LICENSE}", f"SSPL {_VERSION_PREFIX}1"]),
    ("elastic", VERSION, [f"ELASTIC {_LICENSE}", "IDENTIFIER ELASTIC 2 0"]),
    (
        "commons-clause",
        VERSION,
        [f"COMMONS CLAUSE {_LICENSE} condition", "with (?:the )?COMMONS CLAUSE"],
    ),
    (
        "polyform",
        VERSION,
        [
            "POLYFORM (?:noncommercial|small business|strict|shield|perimeter|free trial)"
        ],
    ),
    ("hippocratic", VERSION, [f"HIPPOCRATIC {_LICENSE}"]),
    (
        "openrail",
        VERSION,
        ["OPENRAIL", "CREATIVEML open rail", f"RESPONSIBLE AI {_LICENSE}"],
    ),
    # Public-domain dedications, proprietary notices and generic hints.
    (
        "unlicense",
        VERSION,
        [
            "(?:the|identifier) UNLICENSE",
            "UNLICENSE org",
            "free and UNENCUMBERED software released into the public domain",
        ],
    ),
    (
        "public-domain",
        FAMILY,
        [
            "(?:is|are|placed|released|dedicated) (?:in|into|to) the PUBLIC DOMAIN",
            "PUBLIC DOMAIN MARK",
            "ist GEMEINFREI",
            "est dans le DOMAINE PUBLIC",
            "(?:es de|está en el) DOMINIO público",
        ],
    ),
    (
        "proprietary",
        FAMILY,
        [
            "PROPRIETARY and CONFIDENTIAL",
            "CONFIDENTIAL and PROPRIETARY",
            f"END USER {_LICENSE} AGREEMENT",
            "UNAUTHORIZED (?:copying|reproduction|distribution) (?:[^ ]+ ){0,8}is (?:strictly )?PROHIBITED",
            "no part of this (?:publication|book|work|document) may be REPRODUCED",
        ],
    ),
    (
        "all-rights-reserved",
        FAMILY,
        [
            "all RIGHTS RESERVED",
            "alle RECHTE VORBEHALTEN",
            "TOUS DROITS r[éÉ]serv[éÉ]s",
            "todos los DERECHOS RESERVADOS",
            "tutti i DIRITTI RISERVATI",
            "todos os DIREITOS RESERVADOS",
            "alle RECHTEN VOORBEHOUDEN",
        ],
    ),
    (
        "non-commercial",
        HINT,
        [
            "for (?:personal )?(?:and )?NON COMMERCIAL (?:use|purposes) only",
            "for NONCOMMERCIAL (?:use|purposes) only",
        ],
    ),
    (
        "other",
        HINT,
        [
            f"{_GRANT_VERBS} UNDER (?:the terms of )?(?:the|an?) (?:[^ ]+ ){{1,6}}?LICENSE",
            f"{_GRANT_VERBS} UNDER (?:the terms of )?(?:the|an?) (?:[^ ]+ ){{1,6}}?LICENCE",
            "SPDX license IDENTIFIER [^ ]+",
        ],
    ),
]

# Core signatures are pinned, so their matches are always reported regardless of overlaps.
CORE_SIGNATURES = (
    Signature("mit", VERSION, "under the MIT LICENSE", pinned=True),
    Signature("apache-2", VERSION, "APACHE LICENSE version 2", pinned=True),
    Signature("cc-by-nc", VERSION, "CC by NC", pinned=True),
)

SIGNATURES = CORE_SIGNATURES + tuple(
    Signature(label, priority, pattern)
    for label, priority, patterns in _SIGNATURES
    for pattern in patterns
)
