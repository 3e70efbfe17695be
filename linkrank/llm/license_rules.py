"""License detection rules that match license names, URLs, SPDX identifiers and distinctive phrases.

Patterns are matched against whole words of normalized text: lowercased, with each run of ASCII
punctuation and whitespace collapsed to one space, so ``GPL-2.0`` becomes ``gpl 2 0``. In a pattern,
``~`` matches an optional version prefix: a space, ``v``, ``ver`` or ``version``.

Each table row contains a label, ``|``-separated keywords and a pattern. The keywords act as a
prefilter: a rule is evaluated only if the text contains one of them as a whole word.
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A license detection rule. ``priority`` is a confidence (1-100) used to resolve overlaps."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int


def _parse_rules(priority: int, table: str) -> tuple[LicenseRule, ...]:
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    version_prefix = "(?:v| v ?| version | ver | ?)"
    return tuple(
        LicenseRule(
            label,
            _keyword_variants(keywords, pattern),
            pattern.replace("~", version_prefix),
            priority,
        )
        for label, keywords, pattern in rows
    )


def _keyword_variants(keywords: str, pattern: str) -> tuple[str, ...]:
    """Return the keywords plus variants with the pattern's version, e.g. ``gpl3`` and ``gplv3``."""
    suffixes = [
        "",
        *(
            prefix + digit
            for digit in re.findall(r"~(\d)", pattern)
            for prefix in ("", "v")
        ),
    ]
    return tuple(
        keyword + suffix for keyword in keywords.split("|") for suffix in suffixes
    )


# Phrases that are always reported, regardless of overlapping matches.
BASE_RULES = _parse_rules(
    50,
    """
mit     mit      mit license
apache  apache   apache license
gpl     general  general public license
""",
)

# Machine-readable SPDX tags.
_SPDX_TAG_RULES = _parse_rules(
    98,
    r"""
0bsd          spdx  spdx license identifier 0bsd
agpl-3.0      spdx  spdx license identifier agpl 3 0(?: only| or later)?
apache-2.0    spdx  spdx license identifier apache 2 0
bsd-2-clause  spdx  spdx license identifier bsd 2 clause
bsd-3-clause  spdx  spdx license identifier bsd 3 clause
bsl-1.0       spdx  spdx license identifier bsl 1 0
cc0-1.0       spdx  spdx license identifier cc0 1 0
curl          spdx  spdx license identifier curl
epl-2.0       spdx  spdx license identifier epl 2 0
gpl-2.0       spdx  spdx license identifier gpl 2 0(?: only| or later)?
gpl-3.0       spdx  spdx license identifier gpl 3 0(?: only| or later)?
isc           spdx  spdx license identifier isc
lgpl-2.1      spdx  spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3.0      spdx  spdx license identifier lgpl 3 0(?: only| or later)?
mit           spdx  spdx license identifier mit
mit-0         spdx  spdx license identifier mit 0
mpl-2.0       spdx  spdx license identifier mpl 2 0
ncsa          spdx  spdx license identifier ncsa
openssl       spdx  spdx license identifier openssl
postgresql    spdx  spdx license identifier postgresql
unlicense     spdx  spdx license identifier unlicense
x11           spdx  spdx license identifier x11
zlib          spdx  spdx license identifier zlib
""",
)

# Phrases from license texts and their standard notices.
_LICENSE_TEXT_RULES = _parse_rules(
    95,
    r"""
0bsd          hereby        with or without fee is hereby granted the software is provided
agpl-3.0      affero        affero general public license as published by (?:\S+ ){4,6}version 3
agpl-3.0      remotely      interacting with it remotely through a computer network
apache-1.1    apache        this product includes software developed by the apache software
apache-2.0    apache        apache license~2 0 the license you may not use this file except
apache-2.0    asf           licensed to the apache software foundation asf under one or more
artistic      semblance     maintains some semblance of artistic control
beerware      beer          you can buy me a beer in return
bsd-2-clause  redistribution  redistribution and use in source and binary forms
bsd-3-clause  endorse       redistribution and use in source and binary (?:\S+ ){1,130}?to endorse
bsd-4-clause  advertising   redistribution and use in source (?:\S+ ){1,100}?all advertising materials(?: (?:\S+ ){1,80}?to endorse)?
bsl-1.0       organization  free of charge to any person or organization obtaining a copy
busl-1.1      anniversary   effective on the change date or the fourth anniversary
cc0-1.0       waived        has waived all copyright and related or neighbou?ring rights
cddl-1.0      distribution  subject to the terms of the common development and distribution license
commons-clause  sell        does not grant to you the right to sell the software
elastic-2.0   hosted        may not provide the software to third parties as a hosted or managed
fsfap         royalty       are permitted in any medium without royalty provided the copyright
gfdl          invariant     with no invariant sections no front cover texts
gpl-2.0       general       gnu general public license as published by (?:\S+ ){4,6}version 2
gpl-3.0       general       gnu general public license as published by (?:\S+ ){4,6}version 3
gpl-3.0       copyleft      gnu general public license is a free copyleft license
hpnd          supporting    that both that copyright notice and this permission notice appear in supporting
isc           hereby        with or without fee is hereby granted provided that the above copyright
json          evil          the software shall be used for good not evil
lgpl-2.0      library       library general public license as published by (?:\S+ ){4,6}version 2
lgpl-2.1      lesser        lesser general public license as published by (?:\S+ ){4,6}version 2 1
lgpl-3.0      lesser        lesser general public license as published by (?:\S+ ){4,6}version 3
mit           hereby        permission is hereby granted free of charge to any person obtaining a copy of this software
mpl-2.0       mpl           if a copy of the mpl was not distributed with this file
ofl-1.1       font          to any person obtaining a copy of the font software
openssl       openssl       this product includes software developed by the openssl project
php-3.01      php           this product includes php software freely available from
postgresql    agreement     without fee and without a written agreement is hereby granted
blessing      blessing      in place of a legal notice here is a blessing
unlicense     unencumbered  free and unencumbered software released into the public domain
zlib          misrepresented  the origin of this software must not be misrepresented
""",
)

# License URLs.
_URL_RULES = _parse_rules(
    90,
    r"""
agpl-3.0      gnu              gnu org licenses agpl(?: 3 0)?
apache-2.0    apache           apache org licenses license 2 0
bsd-2-clause  opensource       opensource org licenses? bsd 2 clause
bsd-3-clause  opensource       opensource org licenses? bsd 3 clause
bsl-1.0       boost            boost org license 1 0
cc-by         creativecommons  creativecommons org licenses by \d \d
cc-by-nc      creativecommons  creativecommons org licenses by nc \d \d
cc-by-nc-nd   creativecommons  creativecommons org licenses by nc nd \d \d
cc-by-nc-sa   creativecommons  creativecommons org licenses by nc sa \d \d
cc-by-nd      creativecommons  creativecommons org licenses by nd \d \d
cc-by-sa      creativecommons  creativecommons org licenses by sa \d \d
cc0-1.0       creativecommons  creativecommons org publicdomain zero
public-domain creativecommons  creativecommons org publicdomain mark
epl-1.0       eclipse          eclipse org legal epl v10
epl-2.0       eclipse          eclipse org legal epl (?:2 0|v20)
gfdl          gnu              gnu org (?:licenses|copyleft) fdl
gpl-2.0       gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0       gnu              gnu org licenses gpl 3 0
isc           opensource       opensource org licenses? isc
lgpl-2.1      gnu              gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0      gnu              gnu org licenses lgpl 3 0
lppl          lppl             latex project org lppl
mit           opensource       opensource org licenses? mit
mpl-2.0       mozilla          mozilla org (?:en us )?mpl 2 0
odbl-1.0      opendatacommons  opendatacommons org licenses odbl
odc-by-1.0    opendatacommons  opendatacommons org licenses by
pddl-1.0      opendatacommons  opendatacommons org licenses pddl
ofl-1.1       sil              scripts sil org ofl
ogl-uk        nationalarchives  nationalarchives gov uk doc open government licence
unlicense     unlicense        unlicense org
wtfpl         wtfpl            wtfpl net
""",
)

# License names with a version or variant.
_VERSIONED_NAME_RULES = _parse_rules(
    80,
    r"""
afl-2.1       academic     academic free licen[cs]e~2 1
afl-3.0       academic|afl  (?:academic free licen[cs]e~|afl )3 0
agpl-1.0      affero       affero (?:general public licen[cs]e|gpl)~1(?: 0)?
agpl-3.0      affero       affero (?:general public licen[cs]e|gpl)~3(?: 0)?
agpl-3.0      agpl         agpl~3(?: 0)?
apache-1.0    apache       apache (?:software )?licen[cs]e~1 0
apache-1.1    apache       apache (?:software )?licen[cs]e~1 1
apache-2.0    apache       apache (?:software |public )?licen[cs]e~2(?: 0)?
apache-2.0    apache       (?:under (?:the )?|licen[cs]e )apache~2(?: 0)?
apache-2.0    apache       apache~2(?: 0)? licen[cs]ed?
apsl-2.0      apple        apple public source licen[cs]e~2(?: 0)?
artistic-1.0  artistic     artistic(?: licen[cs]e~| )1 0
artistic-2.0  artistic     artistic(?: licen[cs]e~| )2 0
blueoak-1.0.0  oak         blue oak model licen[cs]e(?:~1 0 0)?
0bsd          bsd          (?:zero clause bsd|bsd zero clause)(?: licen[cs]e)?
bsd-1-clause  bsd          (?:bsd (?:1|one) clause|(?:1|one) clause bsd)(?: licen[cs]e)?
bsd-2-clause  bsd          (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: licen[cs]e)?
bsd-2-clause  bsd|freebsd  (?:simplified bsd|freebsd) licen[cs]e
bsd-3-clause  bsd          (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[cs]e)?
bsd-3-clause  bsd          (?:new|modified|revised) bsd licen[cs]e
bsd-3-clause-clear  bsd    clear bsd licen[cs]e|bsd 3 clause clear
bsd-4-clause  bsd          (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: licen[cs]e)?
bsd-4-clause  bsd          (?:original|old) bsd licen[cs]e
bsl-1.0       boost        boost software licen[cs]e(?:~1 0)?
busl-1.1      business|busl  business source licen[cs]e(?:~1 1)?|busl 1 1
cc-by         cc           cc by (?:[1-4] [05]|licen[cs]ed?)|under (?:a |the )?cc by(?! (?:nc|nd|sa) )
cc-by-nc      cc           cc by nc(?: [1-4] [05])?
cc-by-nc-nd   cc           cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa   cc           cc by nc sa(?: [1-4] [05])?
cc-by-nd      cc           cc by nd(?: [1-4] [05])?
cc-by-sa      cc           cc by sa(?: [1-4] [05])?
cc-by         attribution  creative commons attribution
cc-by-nc      attribution  (?:creative commons )?attribution non ?commercial
cc-by-nc-nd   attribution  (?:creative commons )?attribution non ?commercial no ?deriv\w+
cc-by-nc-sa   attribution  (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nd      attribution  (?:creative commons )?attribution no ?deriv\w+
cc-by-sa      attribution  (?:creative commons )?attribution share ?alike
cc-by         namensnennung  creative commons namensnennung
cc-by-nc      namensnennung  (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nd      namensnennung  (?:creative commons )?namensnennung keine ?bearbeitung(?:en)?
cc-by-sa      namensnennung  (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc      commerciale  (?:creative commons )?attribution pas d(?: |’)utilisation commerciale
cc-by-sa      partage      (?:creative commons )?attribution partage dans les mêmes conditions
cc-by         commons      creative commons (?:atribución|reconocimiento)
cc-by-nc      nocomercial|comercial  (?:creative commons )?(?:atribución|reconocimiento) no ?comercial
cc-by-sa      compartirigual|compartir  (?:creative commons )?(?:atribución|reconocimiento) compartir ?igual
cc0-1.0       cc0          cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0       commons      creative commons zero
cddl-1.0      cddl         cddl~1 0
cddl-1.1      cddl         cddl~1 1
cdla-permissive  permissive  (?:cdla|community data licen[cs]e agreement) permissive
cdla-sharing  sharing      (?:cdla|community data licen[cs]e agreement) sharing
cecill-2.1    cecill       cecill(?: free software licen[cs]e agreement)?~2 1
cecill-b      cecill       cecill b
cecill-c      cecill       cecill c
cpl-1.0       common       common public licen[cs]e~1 0
ecl-2.0       educational  educational community licen[cs]e~2(?: 0)?
elastic-2.0   elastic      elastic licen[cs]e~2(?: 0)?
epl-1.0       eclipse|epl  (?:eclipse public licen[cs]e|epl)~1 0
epl-2.0       eclipse|epl  (?:eclipse public licen[cs]e|epl)~2 0
eupl-1.1      european|eupl  (?:european union public licen[cs]e|eupl)~1 1
eupl-1.2      european|eupl  (?:european union public licen[cs]e|eupl)~1 2
gfdl-1.1      documentation|gfdl  (?:free documentation licen[cs]e|gfdl)~1 1
gfdl-1.2      documentation|gfdl  (?:free documentation licen[cs]e|gfdl)~1 2
gfdl-1.3      documentation|gfdl  (?:free documentation licen[cs]e|gfdl)~1 3
gpl-1.0       general      general public licen[cs]e(?: gpl)?~1(?: 0)?
gpl-2.0       general      general public licen[cs]e(?: gpl)?~2(?: 0)?
gpl-3.0       general      general public licen[cs]e(?: gpl)?~3(?: 0)?
gpl-2.0       general      version 2 of the gnu general public licen[cs]e
gpl-3.0       general      version 3 of the gnu general public licen[cs]e
gpl-2.0       gpl          gpl~2(?: 0)?
gpl-3.0       gpl          gpl~3(?: 0)?
lgpl-2.0      lesser|library  (?:lesser|library) (?:general public licen[cs]e|gpl)~2(?: 0)?
lgpl-2.1      lesser       lesser (?:general public licen[cs]e|gpl)~2 1
lgpl-3.0      lesser       lesser (?:general public licen[cs]e|gpl)~3(?: 0)?
lgpl-2.0      lgpl         lgpl~2(?: 0)?
lgpl-2.1      lgpl         lgpl~2 1
lgpl-3.0      lgpl         lgpl~3(?: 0)?
lppl-1.3      latex|lppl   (?:latex project public licen[cs]e|lppl)~1 3[abc]?
mit-0         attribution  mit no attribution(?: licen[cs]e)?
mpl-1.0       mozilla|mpl  (?:mozilla public licen[cs]e|mpl)~1 0
mpl-1.1       mozilla|mpl  (?:mozilla public licen[cs]e|mpl)~1 1
mpl-2.0       mozilla|mpl  (?:mozilla public licen[cs]e|mpl)~2(?: 0)?
mulanpsl-2.0  mulan        mulan (?:psl|permissive software licen[cs]e)~2
ofl-1.1       font|ofl     (?:open font licen[cs]e|ofl)~1 1
ogl-uk-3.0    government   open government licen[cs]e~3(?: 0)?
osl-2.1       software     open software licen[cs]e~2 1
osl-3.0       software|osl  (?:open software licen[cs]e~|osl )3 0
php-3.01      php          php licen[cs]e~3 01
polyform-noncommercial  polyform  polyform noncommercial
polyform-shield  polyform  polyform shield
polyform-small-business  polyform  polyform small business
python-2.0    python|psf   (?:python software foundation|psf) licen[cs]e(?:~2(?: 0)?)?
sspl-1.0      server|sspl  server side public licen[cs]e|sspl~1(?: 0)?
upl-1.0       permissive   universal permissive licen[cs]e
zpl-2.1       zope|zpl     (?:zope public licen[cs]e|zpl)~2 1
""",
)

# License names without a version.
_NAME_RULES = _parse_rules(
    60,
    r"""
afl           academic     academic free licen[cs]e
agpl          affero|agpl  affero (?:general public licen[cs]e|gpl)|agpl
apache        apache       apache (?:software licen[cs]e|licence|licen[cs]ed)
apsl          apple        apple public source licen[cs]e
artistic      artistic     (?:under the|perl) artistic licen[cs]e
beerware      beerware|beer  beer ?ware licen[cs]e
bsd           bsd          bsd (?:style |like )?licen[cs]ed?
cddl          distribution|cddl  common development and distribution licen[cs]e|cddl
cecill        cecill       cecill licen[cs]e|licence cecill
cern-ohl      cern         cern (?:ohl|open hardware licen[cs]e)
cpal          attribution  common public attribution licen[cs]e
cpl           common       common public licen[cs]e
cpol          project      code project open licen[cs]e
ecl           educational  educational community licen[cs]e
edl           eclipse      eclipse distribution licen[cs]e
efl           eiffel       eiffel forum licen[cs]e
epl           eclipse      eclipse public licen[cs]e
erlpl         erlang       erlang public licen[cs]e
etalab        ouverte      licence ouverte
eupl          european|eupl  european union public licen[cs]e|eupl
dl-de         datenlizenz  datenlizenz deutschland
fal           art          free art licen[cs]e|licence art libre
ftl           freetype     freetype (?:project )?licen[cs]e
gfdl          documentation|gfdl  free documentation licen[cs]e|gfdl
gpl           general|gpl  general public licence|gnu gpl|under the gpl|gpl licen[cs]ed?
gpl           publique     licence publique générale gnu
gpl           licencia     licencia pública general (?:de )?gnu
ipl           ibm          ibm public licen[cs]e
isc           isc          isc licen[cs]ed?
lgpl          lesser|library|lgpl  (?:lesser|library) (?:general public licen[cs]e|gpl)|lgpl
libpng        libpng       libpng licen[cs]e
lppl          latex        latex project public licen[cs]e
miros         miros        miros licen[cs]e
mit           licence|licensed|licenced|expat  mit (?:licence|licen[cs]ed)|expat licen[cs]e
mit           license|licence|licencia  licen(?:[cs]e|cia) mit
mit           lizenz       (?:der|die) mit lizenz
mpl           mozilla      mozilla public licen[cs]e
ms-pl         microsoft    microsoft public licen[cs]e
ms-rl         microsoft    microsoft reciprocal licen[cs]e
nasa          nasa         nasa open source agreement
ncsa          ncsa         ncsa open source licen[cs]e
npl           netscape     netscape public licen[cs]e
odbl-1.0      database|odbl  open database licen[cs]e|odbl
odc-by-1.0    commons      open data commons attribution licen[cs]e
ofl           font         open font licen[cs]e
ogl           government   open government licen[cs]e
oldap         openldap     openldap public licen[cs]e
openrail      openrail|rail  open ?rail m|openrail licen[cs]e
openssl       openssl      openssl licen[cs]e
opl           publication  open publication licen[cs]e
osl           software     open software licen[cs]e
pddl-1.0      dedication   public domain dedication and licen[cs]e
php           php          php licen[cs]e
postgresql    postgresql   postgresql licen[cs]e
qpl           q            q public licen[cs]e
rpl           reciprocal   reciprocal public licen[cs]e
ruby          ruby         ruby (?:s )?licen[cs]e
sleepycat     sleepycat    sleepycat (?:public )?licen[cs]e
spl           sun          sun public licen[cs]e
unicode       unicode      unicode (?:inc )?licen[cs]e
unlicense     unlicense    the unlicense
vim           vim          vim licen[cs]e
w3c           w3c          w3c (?:software|document) (?:and document )?(?:notice and )?licen[cs]e
wtfpl         wtfpl        wtfpl
x11           x11          x11 licen[cs]e
zlib          zlib         zlib (?:libpng )?licen[cs]e
zpl           zope         zope public licen[cs]e
""",
)

# Rights statements that do not name a specific license.
_RIGHTS_STATEMENT_RULES = _parse_rules(
    30,
    r"""
all-rights-reserved  reserved     all rights reserved
all-rights-reserved  vorbehalten  alle rechte vorbehalten
all-rights-reserved  droits       tous droits réservés
all-rights-reserved  reservados   todos (?:los derechos|os direitos) reservados
all-rights-reserved  riservati    tutti i diritti (?:sono )?riservati
creative-commons     commons      creative commons
creative-commons     reserved     some rights reserved
no-redistribution    may          may not be (?:reproduced|redistributed|republished)
no-redistribution    unauthorized|unauthorised  unauthori[sz]ed (?:copying|reproduction) (?:\S+ ){0,10}?prohibited
no-text-mining       mining       (?:including|reserved) (?:\S+ ){0,3}?for text and data mining
non-commercial       commercial|noncommercial  for non ?commercial (?:use|purposes) only
proprietary          proprietary  proprietary and confidential|confidential and proprietary
proprietary          agreement    end user licen[cs]e agreement
public-domain        domain       (?:released|placed|dedicated|is) (?:in|into|to) the public domain
""",
)

STANDARD_RULES = (
    _SPDX_TAG_RULES
    + _LICENSE_TEXT_RULES
    + _URL_RULES
    + _VERSIONED_NAME_RULES
    + _NAME_RULES
    + _RIGHTS_STATEMENT_RULES
)
