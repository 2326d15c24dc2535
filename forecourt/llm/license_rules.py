"""Signature rules for license detection, in priority order.

Each rule is a line with a label, keywords and a regular expression. The expression is matched against whole words in
normalized text: lowercase, without punctuation, and joined by single spaces, so "GPL-2.0" becomes ``gpl 2 0``.
In an expression, ``...`` matches up to 12 words, ``V`` matches an optional "version" or "v" before a number, and ``@``
requires one of the :data:`LICENSE_PREFIXES` to precede the match. The ``|``-separated keywords act as a prefilter:
a rule is only evaluated on texts that contain one, so every match must contain one too. An indented line continues
the previous line.
"""

from __future__ import annotations

from collections.abc import Iterator

# Prefixes that identify a bare name, such as "MIT", as a license.
LICENSE_PREFIXES = (
    "license",
    "licence",
    "license identifier",
    "licensed under",
    "licensed under a",
    "licensed under the",
    "released under",
    "released under the",
    "distributed under the",
    "under the terms of the",
)

# Excerpts from the license texts.
LICENSE_TEXT_RULES = """
mit-0             hereby          permission is hereby granted free of charge ... ... ... ... ...
                                  furnished to do so the software is
mit               hereby          permission is hereby granted free of charge to any person obtaining a copy
mit               substantial     this permission notice shall be included in all copies or substantial portions
bsl-1.0           hereby          permission is hereby granted free of charge to any person or organization obtaining
isc               hereby          for any purpose with or without fee is hereby granted provided that the above
0bsd              hereby          for any purpose with or without fee is hereby granted the software is provided
hpnd              hereby          software and its documentation for any purpose and without fee is hereby granted
postgresql        hereby          without fee and without a written agreement is hereby granted
bsd-4-clause      redistribution  redistribution and use in source and binary forms(?: \\S+){0,110}? all
                                  advertising materials(?: \\S+){0,70}? endorse or promote
bsd-3-clause      redistribution  redistribution and use in source and binary forms(?: \\S+){0,130}? endorse or promote
bsd-2-clause      redistribution  redistribution and use in source and binary forms ... ... ... ... in
                                  binary form must reproduce
bsd               redistribution  redistribution and use in source and binary forms
apache-2.0        licensor        licensor shall mean the copyright owner or entity authorized by the copyright owner
apache-2.0        asf             licensed to the apache software foundation asf under one or more
mpl-2.0           mpl             if a copy of the mpl was not distributed with this file
zlib              misrepresented  the origin of this software must not be misrepresented
unlicense         unencumbered    this is free and unencumbered software released into the public domain
cc0-1.0           waived          has waived all copyright and related or neighbou?ring rights
beerware          beer            you can buy me a beer in return
json              evil            the software shall be used for good not evil
ofl               font            neither the font software nor any of its individual components
fsfap             royalty         are permitted in any medium without royalty provided the copyright notice
artistic          perl            under the same terms as perl (?:5 )?itself
ruby              ruby            under the same terms as ruby
ncsa              illinois        neither the names? of ... university of illinois nor the names
openssl           openssl         this product includes software developed by the openssl project
php               php             this product includes php software freely available
blessing          blessing        in place of a legal notice here is a blessing
fair              instrument      usage of the works is permitted provided that this instrument is retained
unicode           unicode         obtaining a copy of (?:the )?unicode data files
ogl-uk            sector          contains public sector information licensed under
"""

# URLs where licenses are published.
URL_RULES = """
apache-2.0        apache          apache org licenses license 2 0
mit               opensource      opensource org licenses? mit
mit               mit             mit license org
isc               opensource      opensource org licenses? isc
bsd-2-clause      opensource      opensource org licenses? bsd 2 clause
bsd-3-clause      opensource      opensource org licenses? bsd 3 clause
mpl-2.0           mozilla         mozilla org (?:en us )?mpl 2 0
epl-1.0           eclipse         eclipse org legal epl v10
epl-2.0           eclipse         eclipse org legal epl (?:2 0|v20)
bsl-1.0           boost           boost org license 1 0
cc0-1.0           creativecommons creativecommons org publicdomain zero
public-domain     creativecommons creativecommons org publicdomain mark
unlicense         unlicense       unlicense org
wtfpl             wtfpl           wtfpl net
ofl               sil             scripts sil org ofl
odbl              opendatacommons opendatacommons org licenses odbl
odc-by            opendatacommons opendatacommons org licenses by
pddl              opendatacommons opendatacommons org licenses pddl
lppl              lppl            latex project org lppl
"""

# License names and identifiers that specify a version or variant.
VERSIONED_NAME_RULES = """
apache-2.0        apache|asl      (?:apache (?:software )?(?:licen[cs]e )?|asl )V2(?: 0)?(?! [1-9])(?: licen[cs]e)?
apache-1.1        apache          apache (?:software )?(?:licen[cs]e )?V1 1
apache-1.0        apache          apache (?:software )?(?:licen[cs]e )?V1 0
mit-0             mit             mit (?:0 licen[cs]e|no attribution(?: licen[cs]e)?)|@mit 0
0bsd              0bsd|bsd        0bsd|(?:zero|0) clause bsd(?: licen[cs]e)?|bsd zero clause(?: licen[cs]e)?
bsd-2-clause-patent patent        bsd (?:2 clause )?(?:plus )?patent(?: licen[cs]e)?
bsd-3-clause-clear clear          bsd 3 clause clear(?: licen[cs]e)?|clear bsd licen[cs]e
bsd-1-clause      bsd             bsd 1 clause(?: licen[cs]e)?
bsd-2-clause      bsd|freebsd     (?:bsd 2 clause|(?:(?:2|two) clause|simplified) bsd)(?:
                                  licen[cs]e)?|freebsd licen[cs]e
bsd-3-clause      bsd             (?:bsd 3 clause|(?:3|three) clause bsd)(?:
                                  licen[cs]e)?|(?:new|modified|revised) bsd licen[cs]e
bsd-4-clause      bsd             (?:bsd 4 clause|(?:4|four) clause bsd)(?: licen[cs]e)?|(?:old|original) bsd licen[cs]e
mpl-2.0           mozilla|mpl     (?:mozilla public licen[cs]e|mpl) V2(?: 0)?
mpl-1.1           mozilla|mpl     (?:mozilla public licen[cs]e|mpl) V1 1
mpl-1.0           mozilla|mpl     (?:mozilla public licen[cs]e|mpl) V1 0
epl-2.0           eclipse|epl     (?:eclipse public licen[cs]e|epl) V2 0
epl-1.0           eclipse|epl     (?:eclipse public licen[cs]e|epl) V1 0
cddl-1.1          cddl|distribution (?:common development and distribution licen[cs]e(?: cddl)?|cddl) V1 1
cddl-1.0          cddl|distribution (?:common development and distribution licen[cs]e(?: cddl)?|cddl) V1 0
eupl-1.2          eupl|european   (?:european union public licen[cs]e(?: eupl)?|eupl) V1 2
eupl-1.1          eupl|european   (?:european union public licen[cs]e(?: eupl)?|eupl) V1 1
artistic-2.0      artistic        artistic (?:licen[cs]e )?V2 0
artistic-1.0      artistic        artistic (?:licen[cs]e )?V1 0
afl-3.0           academic|afl    (?:academic free licen[cs]e|afl) V3 0
afl-2.1           academic|afl    (?:academic free licen[cs]e|afl) V2 1
osl-3.0           software|osl    (?:open software licen[cs]e|osl) V3 0
osl-2.1           software|osl    (?:open software licen[cs]e|osl) V2 1
ecl-2.0           educational|ecl (?:educational community licen[cs]e|ecl) V2 0
apsl-2.0          apple|apsl      (?:apple public source licen[cs]e|apsl) V2 0
lppl-1.3          latex|lppl      (?:latex project public licen[cs]e|lppl) V1 3[abc]?
ofl-1.1           font|ofl        (?:(?:sil )?open font licen[cs]e|ofl) V1 1
php-3.01          php             php licen[cs]e V3 01
python-2.0        python|psf      (?:python software foundation licen[cs]e|psf) V2(?: 0)?
zpl-2.1           zope|zpl        (?:zope public licen[cs]e(?: zpl)?|zpl) V2 1
cecill-2.1        cecill          cecill (?:free software )?(?:licen[cs]e )?(?:agreement )?V2 1
cecill-b          cecill          cecill b
cecill-c          cecill          cecill c
mulanpsl-2.0      mulan|mulanpsl  (?:mulan permissive software licen[cs]e|mulan ?psl) V2(?: 0)?
bsl-1.0           boost|bsl       boost software licen[cs]e(?: V1 0)?|bsl 1 0
busl-1.1          business|busl   business source licen[cs]e(?: V1 1)?|busl 1 1
sspl-1.0          server|sspl     server side public licen[cs]e(?: V1)?|sspl(?: 1 0)?
elastic-2.0       elastic         elastic licen[cs]e V2(?: 0)?
upl-1.0           universal|upl   universal permissive licen[cs]e(?: V1 0)?|upl 1 0
blueoak-1.0.0     oak|blueoak     blue oak model licen[cs]e|blueoak 1 0 0
cc0-1.0           cc0|zero        (?:creative commons )?cc0(?: 1 0)?|(?:creative commons|cc) zero
ogl-uk-3.0        government|ogl  open government licen[cs]e V3(?: 0)?|ogl uk 3 0
ogl-canada-2.0    canada          open government licen[cs]e canada|ogl canada 2 0
etalab-2.0        ouverte|etalab  licence ouverte(?: V2 0)?|etalab 2 0
dl-de-by-2.0      datenlizenz|dl  datenlizenz deutschland (?:\\S+ )?namensnennung|dl de by 2 0
cdla-permissive   permissive      (?:community data licen[cs]e agreement|cdla) permissive
cdla-sharing      sharing         (?:community data licen[cs]e agreement|cdla) sharing
cern-ohl-s        cern            cern ohl s|cern open hardware licen[cs]e V2 strongly reciprocal
cern-ohl-w        cern            cern ohl w|cern open hardware licen[cs]e V2 weakly reciprocal
cern-ohl-p        cern            cern ohl p|cern open hardware licen[cs]e V2 permissive
polyform-noncommercial polyform   polyform noncommercial(?: licen[cs]e)?
polyform-small-business polyform  polyform small business(?: licen[cs]e)?
polyform-shield   polyform        polyform shield(?: licen[cs]e)?
classpath-exception classpath     classpath exception
llvm-exception    llvm            llvm exceptions?
gcc-exception     gcc             gcc (?:runtime library )?exception
font-exception    font            font exception 2 0
linux-syscall-note syscall        linux syscall note
"""

# License names without a version.
NAME_RULES = """
agpl              affero|agpl     (?:gnu )?(?:affero (?:general public licen[cs]e|gpl)|agpl)
lgpl              lesser|library|lgpl (?:gnu )?(?:(?:lesser|library) (?:gnu )?(?:general public licen[cs]e|gpl)|lgpl)
gfdl              documentation|gfdl (?:gnu )?free documentation licen[cs]e|gfdl
gpl               gnu             gnu (?:general )?public licen[cs]e|gnu gpl
gpl               gpl             @gpl|gpl licen[cs]ed?
gpl               licence         general public licence
gpl               publique        licence publique générale(?: gnu)?
gpl               licencia        licencia pública general(?: de)?(?: gnu)?
gpl               lizenz          gpl lizenz|allgemeine öffentliche (?:gnu )?lizenz
mit               mit             mit (?:style |x11 )?licen[cs]ed?|@mit
mit               lizenz|licencia mit lizenz|licencia mit
mit               expat           expat licen[cs]e
apache            apache          apache (?:software |style )?licen[cs]ed?|@apache
apache            apache          apache lizenz|licen(?:ce|cia) apache
bsd               bsd             bsd (?:style |like )?licen[cs]ed?|@bsd
bsd               bsd             bsd lizenz|licen(?:ce|cia) bsd
isc               isc             isc licen[cs]ed?|@isc
x11               x11             x11 licen[cs]e
zlib              zlib            zlib (?:libpng )?licen[cs]e|@zlib
libpng            libpng          libpng licen[cs]e
curl              curl            curl licen[cs]e
icu               icu             icu licen[cs]e
ncsa              ncsa            ncsa (?:open source )?licen[cs]e
postgresql        postgresql      postgresql licen[cs]e
openssl           openssl         openssl licen[cs]e
openldap          openldap        openldap public licen[cs]e
python            python|psf      python (?:software foundation )?licen[cs]e|psf licen[cs]e
php               php             php licen[cs]e
ruby              ruby            ruby licen[cs]e
vim               vim             vim licen[cs]e
tcl               tcl             tcl (?:tk )?licen[cs]e
w3c               w3c             w3c (?:software |document )(?:and document )?(?:notice and )?licen[cs]e
unicode           unicode         unicode (?:inc )?licen[cs]e(?: agreement)?
imagemagick       imagemagick     imagemagick licen[cs]e
ftl               freetype        freetype (?:project )?licen[cs]e
ijg               jpeg            independent jpeg group licen[cs]e
sleepycat         sleepycat       sleepycat (?:public )?licen[cs]e
hpnd              historical      historical permission notice and disclaimer
mpl               mozilla|mpl     mozilla public licen[cs]e|mpl licen[cs]ed?
npl               netscape        netscape public licen[cs]e
epl               eclipse         eclipse public licen[cs]e
edl               eclipse         eclipse distribution licen[cs]e
cpl               common          common public licen[cs]e
cpal              attribution     common public attribution licen[cs]e
ipl               ibm             ibm public licen[cs]e
cddl              cddl|distribution common development and distribution licen[cs]e|cddl
spl               sun             sun public licen[cs]e
sissl             sun             sun industry standards source licen[cs]e
eupl              eupl|european   european union public licen[cs]e|eupl
cecill            cecill          cecill
ms-pl             microsoft       microsoft public licen[cs]e
ms-rl             microsoft       microsoft reciprocal licen[cs]e
apsl              apple           apple public source licen[cs]e
afl               academic        academic free licen[cs]e
osl               software        open software licen[cs]e
ecl               educational     educational community licen[cs]e
artistic          artistic        (?:perl|clarified|under the|terms of the) artistic licen[cs]e
lppl              latex|lppl      latex project public licen[cs]e|lppl
qpl               q               q public licen[cs]e
rpl               reciprocal      reciprocal public licen[cs]e
rpsl              realnetworks    realnetworks public source licen[cs]e
lpl               lucent          lucent public licen[cs]e
erlpl             erlang          erlang public licen[cs]e
zpl               zope            zope public licen[cs]e
nasa              nasa            nasa open source agreement
nokia             nokia           nokia open source licen[cs]e
efl               eiffel          eiffel forum licen[cs]e
aladdin           aladdin         aladdin free public licen[cs]e
cal               autonomy        cryptographic autonomy licen[cs]e
hippocratic       hippocratic     hippocratic licen[cs]e
parity            parity          parity public licen[cs]e
prosperity        prosperity      prosperity public licen[cs]e
fsl               functional      functional source licen[cs]e
elastic           elastic         elastic licen[cs]e
confluent         confluent       confluent community licen[cs]e
rsal              redis           redis source available licen[cs]e
commons-clause    commons         commons clause
wtfpl             wtfpl           wtfpl
beerware          beerware|beer   beer ?ware licen[cs]e
unlicense         unlicense       the unlicense|@unlicense
ofl               font            (?:sil )?open font licen[cs]e
ipa               ipa             ipa font licen[cs]e
ufl               ubuntu          ubuntu font licen[cs]e
odbl              database|odbl   open database licen[cs]e|odbl
odc-by            attribution|odc open data commons attribution licen[cs]e|odc by
pddl              dedication|pddl public domain dedication and licen[cs]e|odc pddl
ogl               government      open government licen[cs]e
opl               publication     open publication licen[cs]e
fal               art             free art licen[cs]e|licence art libre
open-game         game            open game licen[cs]e
cern-ohl          cern            cern (?:ohl|open hardware licen[cs]e)
tapr-ohl          tapr            tapr open hardware licen[cs]e
solderpad         solderpad       solderpad hardware licen[cs]e
openrail          openrail|rail   openrail(?: m)?|open rail (?:m|licen[cs]e)
llama             llama           llama (?:[0-9] ){0,2}community licen[cs]e
cc                creative        creative commons(?: licen[cs]ed?)?
"""

# Statements that grant or restrict rights without naming a license.
STATEMENT_RULES = """
public-domain     domain          (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain
public-domain     gemeinfrei      gemeinfrei
public-domain     domaine         dans le domaine public
public-domain     dominio         (?:de|en el) dominio público
non-commercial    commercial|noncommercial for (?:personal |research )?(?:and |or )?non ?commercial
                                  (?:use|purposes) only
non-commercial    commercial      not for commercial use|commercial use is (?:strictly )?(?:prohibited|not permitted)
research-only     research|academic for (?:research|academic) (?:use|purposes) only
no-ai-training    train|training  (?:may|must) not be used (?:to train|for training) (?:any
                                  )?(?:ai|artificial intelligence|machine learning)
no-ai-training    mining          text and data mining (?:rights )?(?:is|are) (?:expressly )?(?:reserved|prohibited)
eula              agreement|eula  end user licen[cs]e agreement|eula
proprietary       proprietary     proprietary and confidential|confidential and proprietary
proprietary       unauthorized|unauthorised unauthori[sz]ed (?:copying|reproduction|distribution) ... prohibited
proprietary       reproduced      no part of this ... may be reproduced
proprietary       written         may not be (?:copied|reproduced|redistributed) ... without ... written
                                  (?:permission|consent)
all-rights-reserved reserved      all rights reserved
all-rights-reserved vorbehalten   alle rechte vorbehalten
all-rights-reserved droits        tous droits réservés
all-rights-reserved reservados    todos (?:los derechos|os direitos) reservados
all-rights-reserved riservati     tutti i diritti (?:sono )?riservati
"""

# GNU licenses as (identifier, keywords, name pattern, versions).
GNU_LICENCES = (
    ("agpl", "affero", "affero general public licen[cs]e", ("1.0", "3.0")),
    (
        "lgpl",
        "lesser|library",
        "(?:lesser|library) general public licen[cs]e",
        ("2.1", "2.0", "3.0"),
    ),
    ("gfdl", "documentation", "free documentation licen[cs]e", ("1.1", "1.2", "1.3")),
    ("gpl", "general", "general public licen[cs]e", ("1.0", "2.0", "3.0")),
)
# Creative Commons licenses: the long-form pattern for each term, the term combinations, and the versions.
CC_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv[a-z]*(?: works)?",
}
CC_VARIANTS = ("by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _generate_gnu_rules() -> Iterator[str]:
    published_by = "(?:as published by the free software foundation )?(?:either )?"
    or_later = "(?: of the licen[cs]e)? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
    for abbr, keyword, name, versions in GNU_LICENCES:
        for version in versions:
            major, minor = version.split(".")
            version_pattern = f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"
            pattern = f"(?:gnu )?(?:(?:{name}(?: {abbr})?|{abbr}) {published_by}V|{abbr}v?){version_pattern}"
            keywords = f"{keyword}|{abbr}|{abbr}{major}|{abbr}v{major}"
            yield f"{abbr}-{version}-or-later {keywords} {pattern}{or_later}"
            yield f"{abbr}-{version} {keywords} {pattern}(?: only)?"


def _generate_creative_commons_rules() -> Iterator[str]:
    for variant in CC_VARIANTS:
        short_form = variant.replace("-", " ")
        long_form = " ".join(CC_TERMS[term] for term in variant.split("-"))
        pattern = f"(?:(?:creative commons )?cc|creative ?commons(?: org licenses)?) (?:{short_form}|{long_form})"
        for version in CC_VERSIONS:
            version_pattern = version.replace(".", " ")
            yield f"cc-{variant}-{version} cc|creative|creativecommons {pattern} (?:licen[cs]e )?V{version_pattern}"
        yield f"cc-{variant} cc|creative|creativecommons {pattern}"


# (match confidence, rule table) pairs, highest priority first.
RULE_GROUPS = (
    (1.0, LICENSE_TEXT_RULES),
    (0.95, URL_RULES),
    (
        0.9,
        "\n".join(
            [
                *_generate_gnu_rules(),
                *_generate_creative_commons_rules(),
                VERSIONED_NAME_RULES,
            ]
        ),
    ),
    (0.75, NAME_RULES),
    (0.5, STATEMENT_RULES),
)
