"""Licence notice signatures, in descending order of priority.

Each line has a label and a regular expression matched against lower-case words separated by single
spaces. ``<`` marks the keyword: a literal word that must be present for the expression to be
evaluated. In the expressions, ``~`` matches "license" or "licence", ``#`` matches an optional
"version" or "v" before a number, and ``*`` matches up to six words.
"""

# Notices that deny or revoke a licence. These take priority over any match they overlap.
DENIALS = r"""
no-license      not (?:licen[sc]ed|released|distributed) <under * (?:~|gpl|mit|by)
no-license      no longer (?:licen[sc]ed|released|distributed) <under * (?:~|gpl|mit|by)
no-license      no ~ is <granted
no-license      nothing * shall be <construed as granting * ~
no-license      (?:not|no longer) (?:yet )?in the public <domain
no-ai-training  not be used to <train * models?
no-ai-training  not be used for <training * models?
no-ai-training  text and data <mining * (?:reserved|prohibited)
no-ai-training  <noai(?: noimageai)?
no-ai-training  <tdm reservation 1
"""

# Machine-readable tags and licence URLs.
IDENTIFIERS = r"""
mit             <spdx ~ identifier mit
mit-0           <spdx ~ identifier mit 0
apache-1.1      <spdx ~ identifier apache 1 1
apache-2        <spdx ~ identifier apache 2 0
bsd-2-clause    <spdx ~ identifier bsd 2 clause
bsd-3-clause    <spdx ~ identifier bsd 3 clause
bsd-4-clause    <spdx ~ identifier bsd 4 clause
0bsd            <spdx ~ identifier 0bsd
isc             <spdx ~ identifier isc
gpl-2           <spdx ~ identifier gpl 2 0(?: only| or later)?
gpl-3           <spdx ~ identifier gpl 3 0(?: only| or later)?
lgpl-2          <spdx ~ identifier lgpl 2 0(?: only| or later)?
lgpl-2.1        <spdx ~ identifier lgpl 2 1(?: only| or later)?
lgpl-3          <spdx ~ identifier lgpl 3 0(?: only| or later)?
agpl-3          <spdx ~ identifier agpl 3 0(?: only| or later)?
mpl-1.1         <spdx ~ identifier mpl 1 1
mpl-2           <spdx ~ identifier mpl 2 0
epl-1           <spdx ~ identifier epl 1 0
epl-2           <spdx ~ identifier epl 2 0
cddl            <spdx ~ identifier cddl 1 [01]
eupl            <spdx ~ identifier eupl 1 [012]
boost-1         <spdx ~ identifier bsl 1 0
busl-1.1        <spdx ~ identifier busl 1 1
zlib            <spdx ~ identifier zlib
unlicense       <spdx ~ identifier unlicense
cc0             <spdx ~ identifier cc0 1 0
artistic-2      <spdx ~ identifier artistic 2 0
ofl             <spdx ~ identifier ofl 1 [01]
gfdl            <spdx ~ identifier gfdl 1 [123]
python          <spdx ~ identifier (?:psf|python) 2 0
mit             <opensource org licenses? mit
bsd-2-clause    <opensource org licenses? bsd 2 clause
bsd-3-clause    <opensource org licenses? bsd 3 clause
isc             <opensource org licenses? isc
apache-2        <opensource org licenses? apache 2 0
apache-2        <apache org licenses license 2 0
gpl             <gnu org (?:licenses|copyleft) gpl
gpl-2           <gnu org licenses (?:old licenses )?gpl 2 0
gpl-3           <gnu org licenses gpl 3 0
lgpl            <gnu org (?:licenses|copyleft) (?:lgpl|lesser)
lgpl-2.1        <gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3          <gnu org licenses lgpl 3 0
agpl-3          <gnu org licenses agpl(?: 3 0)?
gfdl            <gnu org (?:licenses|copyleft) fdl
mpl-2           <mozilla org (?:en us )?mpl 2 0
epl-1           <eclipse org legal epl v10
epl-2           <eclipse org legal epl (?:v20|2 0)
boost-1         <boost org license 1 0
unlicense       <unlicense org
cc-by           <creativecommons org licenses by
cc-by-sa        <creativecommons org licenses by sa
cc-by-nd        <creativecommons org licenses by nd
cc-by-nc        <creativecommons org licenses by nc
cc-by-nc-sa     <creativecommons org licenses by nc sa
cc-by-nc-nd     <creativecommons org licenses by nc nd
cc0             <creativecommons org publicdomain zero
public-domain   <creativecommons org publicdomain mark
odbl            <opendatacommons org licenses odbl
odc-by          <opendatacommons org licenses by
pddl            <opendatacommons org licenses pddl
ofl             scripts <sil org ofl
ogl-uk          <nationalarchives gov uk doc open government licence
"""

# Excerpts from the licence texts themselves.
TEXTS = r"""
mit             permission is <hereby granted free of charge to any person obtaining a copy
mit             this permission notice shall be included in all copies or <substantial portions
isc             for any purpose with or without fee is <hereby granted provided that
bsd             <redistribution and use in source and binary forms with or without modification
bsd-3-clause    may be used to <endorse or promote products derived from this software
bsd-4-clause    all <advertising materials mentioning features or use of this software must display
apache-2        you may not use this file except in <compliance with the license
apache-2        licensed to the <apache software foundation asf under one or more
gpl             you should have received a copy of the <gnu general public ~
lgpl            you should have received a copy of the <gnu (?:lesser|library) general public ~
agpl-3          you should have received a copy of the <gnu affero general public ~
gpl-2           <gnu general public ~ as published by * (?:either )?#2
gpl-3           <gnu general public ~ as published by * (?:either )?#3
lgpl-2.1        <gnu lesser general public ~ as published by * (?:either )?#2 1
lgpl-3          <gnu lesser general public ~ as published by * (?:either )?#3
gfdl            with no <invariant sections no front cover texts
mpl-2           this source code form is subject to the terms of the <mozilla public ~ #2 0
mpl-1.1         contents of this file are subject to the <mozilla public ~ #1 1
zlib            the origin of this software must not be <misrepresented
boost-1         permission is <hereby granted free of charge to any person or organization
unlicense       free and <unencumbered software released into the public domain
cc0             has <waived all copyright and related or neighbou?ring rights
beerware        you can buy me a <beer in return
json            the software shall be used for good not <evil
openssl         this product includes software developed by the <openssl project
postgresql      without fee and without a written agreement is <hereby granted
ofl             this font software is licensed under the <sil open font ~
fsfap           with or without modification are permitted in any medium without <royalty
gutenberg       this <ebook is for the use of anyone anywhere * at no cost
"""

# Licence names. A longer match suppresses any shorter one it contains.
NAMES = r"""
mit             <mit ~
mit             <mit licen[sc]ed
mit             ~ <mit
mit             (?:available|distributed|licen[sc]ed|released) under (?:the )?<mit
mit             under the terms of (?:the )?<mit
mit             <expat ~
mit             <mit lizenz
mit             licencia <mit
mit-0           <mit no attribution
x11             <x11 ~
apache          <apache (?:software )?~
apache-1.1      <apache (?:software )?~ #1 1
apache-2        <apache (?:software )?~ #2(?: 0)?
apache-2        <apache #2(?: 0)? (?:~|licen[sc]ed)
apache-2        (?:~|licencia|under(?: the)?) <apache #2(?: 0)?
apache-2        <apache lizenz #2(?: 0)?
bsd             <bsd (?:style )?(?:~|licen[sc]ed|lizenz)
bsd-2-clause    <bsd (?:2|two) clause(?: ~)?
bsd-2-clause    (?:2|two) clause <bsd(?: ~)?
bsd-2-clause    simplified <bsd ~
bsd-2-clause    <freebsd ~
bsd-3-clause    <bsd (?:3|three) clause(?: ~)?
bsd-3-clause    (?:3|three) clause <bsd(?: ~)?
bsd-3-clause    (?:new|revised|modified) <bsd ~
bsd-4-clause    <bsd (?:4|four) clause(?: ~)?
bsd-4-clause    (?:original|old) <bsd ~
0bsd            zero clause <bsd(?: ~)?
0bsd            <bsd zero clause(?: ~)?
isc             <isc ~
gpl             (?:gnu )?<general public ~
gpl             gnu <gpl
gpl             <gpl (?:~|licen[sc]ed|lizenz)
gpl             under (?:the )?<gpl
gpl             licence publique <générale gnu
gpl             licencia <pública general (?:de )?gnu
gpl-1           (?:gnu )?<general public ~ #1
gpl-2           (?:gnu )?<general public ~ (?:gpl )?#2(?: 0)?
gpl-2           (?:under (?:the )?)?(?:gnu )?<gpl #2(?: 0)?(?: ~)?
gpl-2           <gplv2
gpl-3           (?:gnu )?<general public ~ (?:gpl )?#3(?: 0)?
gpl-3           (?:under (?:the )?)?(?:gnu )?<gpl #3(?: 0)?(?: ~)?
gpl-3           <gplv3
lgpl            (?:gnu )?(?:lesser|library) <general public ~
lgpl            (?:gnu )?<lgpl
lgpl-2          (?:gnu )?library <general public ~ #2(?: 0)?
lgpl-2.1        (?:gnu )?lesser <general public ~ (?:lgpl )?#2 1
lgpl-2.1        (?:gnu )?<lgpl #2 1
lgpl-2.1        <lgplv2 1
lgpl-3          (?:gnu )?lesser <general public ~ (?:lgpl )?#3(?: 0)?
lgpl-3          (?:gnu )?<lgpl #3(?: 0)?
lgpl-3          <lgplv3
agpl-3          (?:gnu )?<affero general public ~(?: #3(?: 0)?)?
agpl-3          (?:gnu )?<agpl(?: #3(?: 0)?)?
agpl-3          <agplv3
gfdl            gnu free <documentation ~
gfdl            <gfdl
gfdl            <gnu lizenz für freie dokumentation
mpl             <mozilla public ~
mpl-1.1         <mozilla public ~ #1 1
mpl-1.1         <mpl #1 1
mpl-2           <mozilla public ~ #2(?: 0)?
mpl-2           <mpl #2(?: 0)?
epl             <eclipse public ~
epl-1           <eclipse public ~ #1(?: 0)?
epl-2           <eclipse public ~ #2(?: 0)?
edl             <eclipse distribution ~
cpl             <common public ~
cpal            <common public attribution ~
cddl            <common development and distribution ~
cddl            <cddl
eupl            european <union public ~
eupl            <eupl
cecill          <cecill(?: [bc])?
artistic        <artistic ~
artistic-2      <artistic ~ #2(?: 0)?
artistic        same terms as <perl(?: 5)? itself
boost-1         <boost software ~
zlib            <zlib (?:libpng )?~
libpng          <libpng ~
python          <python software foundation ~
php             <php ~ #3(?: 01?)?
ruby            <ruby ~
postgresql      <postgresql ~
openssl         <openssl ~
ncsa            university of illinois <ncsa open source ~
afl             <academic free ~
osl             open <software ~ #[123](?: [01])?
ecl-2           <educational community ~
ms-pl           <microsoft public ~
ms-rl           <microsoft reciprocal ~
apsl            <apple public source ~
upl             universal <permissive ~
lppl            <latex project public ~
mulan           <mulan (?:psl|permissive software ~)
blueoak         blue <oak model ~
unicode         <unicode (?:data files and software )?~
w3c             <w3c (?:software|document|software and document)(?: notice and)? ~
zpl             <zope public ~
unlicense       the <unlicense
wtfpl           <wtfpl
beerware        <beerware ~
ofl             (?:sil )?open <font ~
busl-1.1        <business source ~
sspl            <server side public ~
elastic-2       <elastic ~
polyform        <polyform (?:noncommercial|shield|strict|perimeter|small business) ~
commons-clause  <commons clause
openrail        (?:creativeml )?<openrail(?: m)?
openrail        <responsible ai ~
cc              <creative commons(?: ~)?
cc-by           <cc by(?: [1-4] [05])?
cc-by           <creative commons (?:attribution|namensnennung|atribución|reconocimiento|paternité)
cc-by-sa        <cc by sa
cc-by-sa        <creative commons attribution share ?alike
cc-by-sa        <creative commons namensnennung weitergabe unter gleichen bedingungen
cc-by-sa        <creative commons attribution partage dans les mêmes conditions
cc-by-sa        <creative commons (?:atribución|reconocimiento) compartir ?igual
cc-by-nd        <cc by nd
cc-by-nd        <creative commons attribution no ?deriv(?:s|atives|ative works)
cc-by-nd        <creative commons namensnennung keine bearbeitung(?:en)?
cc-by-nc        <creative commons attribution non ?commercial
cc-by-nc        <creative commons namensnennung nicht ?kommerziell
cc-by-nc        <creative commons attribution pas d utilisation commerciale
cc-by-nc        <creative commons (?:atribución|reconocimiento) no ?comercial
cc-by-nc-sa     <cc by nc sa
cc-by-nc-sa     <creative commons attribution non ?commercial share ?alike
cc-by-nc-nd     <cc by nc nd
cc-by-nc-nd     <creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc0             <cc0(?: 1 0)?
cc0             <cc zero
cc0             <creative commons (?:zero|cc0)
odbl            open <database ~
odbl            <odbl
odc-by          open data <commons attribution ~
pddl            public <domain dedication and ~
cdla            <community data ~ agreement
ogl-uk          open <government licence
etalab          licence <ouverte(?: open licence)?
dl-de           <datenlizenz deutschland
free-art        free <art ~
free-art        licence <art libre
"""

# Generic statements. Any more specific match on the same words takes priority.
STATEMENTS = r"""
public-domain   (?:in|into|to) the public <domain
public-domain   (?:dans|du) (?:le )?<domaine public
public-domain   (?:de|en el) <dominio público
public-domain   <gemeinfrei
public-domain   no known <copyright restrictions
proprietary     all rights <reserved
proprietary     alle rechte <vorbehalten
proprietary     tous <droits réservés
proprietary     todos los derechos <reservados
proprietary     todos os direitos <reservados
proprietary     tutti i diritti <riservati
proprietary     alle rechten <voorbehouden
proprietary     <proprietary and confidential
proprietary     confidential and <proprietary
proprietary     may not be (?:copied or )?<reproduced * without * (?:permission|consent)
proprietary     no part of this * may be <reproduced
proprietary     <unauthorized (?:copying|reproduction|use|distribution) * prohibited
proprietary     end <user ~ agreement
non-commercial  for (?:personal )?non <commercial (?:use|purposes) only
non-commercial  not for <commercial (?:use|purposes)
non-commercial  for (?:academic|research|educational) <purposes only
"""
