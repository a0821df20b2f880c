"""Signatures of software and content licences.

One rule a line: label, priority, keyword, regular expression.  Expressions run
over a text's words in lower case with single spaces, so "BSD-3-Clause" reads
"bsd 3 clause".  The keyword is a word that every match contains.  Priority 3
marks grants and identifiers, 2 full names, 1 loose mentions.
"""

SIGNATURES = """
0bsd 2 0bsd 0bsd
0bsd 2 zero (bsd )?zero clause bsd( licen[cs]e)?
aal 2 attribution attribution assurance licen[cs]e
afl 2 academic academic free licen[cs]e( v(ersion)? ?[1-3]( [0-9])?)?
afl 3 afl afl [1-3] [0-9]
agpl-1.0 2 affero affero general public licen[cs]e( version)? 1( 0)?
agpl-3.0 3 agpl agpl (v ?)?3( 0)?( only| or later)?
agpl-3.0 3 agpl3 agpl3( 0)?( only| or later)?
agpl-3.0 3 agplv3 agplv3
agpl-3.0 3 affero under the (terms of the )?gnu affero general public licen[cs]e
agpl-3.0 2 affero (gnu )?affero general public licen[cs]e( v(ersion)? ?3( 0)?)?
antlr-pd 2 antlr antlr (software rights notice|pd)
apache 1 apache apache license
apache 3 apache licen[cs]ed under (the )?apache licen[cs]e
apache-1.0 2 apache apache( software)? licen[cs]e v(ersion)? ?1 0
apache-1.1 2 apache apache( software)? licen[cs]e v(ersion)? ?1 1
apache-1.1 3 apache apache 1 1
apache-2.0 3 apache apache 2 0
apache-2.0 2 apache apache( software)? licen[cs]e (v|version )?2( 0)?
apache-2.0 3 apache licen[cs]ed under the apache licen[cs]e version 2 0
apache-2.0 3 apache https? www apache org licen[cs]es license 2 0
apple-psl 2 apple apple public source licen[cs]e( version [12]( [0-9])?)?
apple-psl 3 apsl apsl [12] [0-9]
artistic-1.0 2 artistic artistic licen[cs]e( v(ersion)?)? ?1 0
artistic-2.0 2 artistic artistic licen[cs]e( v(ersion)?)? ?2 0
artistic-2.0 3 artistic artistic 2 0
artistic 1 artistic (the )?artistic licen[cs]e
beerware 2 beer the beer ware licen[cs]e
beerware 2 beerware beerware( licen[cs]e)?
bittorrent 2 bittorrent bittorrent open source licen[cs]e
blueoak-1.0 2 blue blue oak model licen[cs]e( 1 0 0)?
boost-1.0 2 boost boost software licen[cs]e( version)?( 1 0)?
boost-1.0 3 bsl bsl 1 0
bsd 1 bsd bsd( style)? licen[cs]es?
bsd 3 bsd (licen[cs]ed|released|distributed) under (the |a )?bsd licen[cs]e
bsd-1-clause 2 bsd bsd 1 clause( licen[cs]e)?
bsd-2-clause 2 bsd bsd 2 clause( licen[cs]e)?
bsd-2-clause 2 simplified simplified bsd licen[cs]e
bsd-2-clause 2 freebsd freebsd licen[cs]e
bsd-3-clause 2 bsd bsd 3 clause( licen[cs]e)?
bsd-3-clause 2 revised revised bsd licen[cs]e
bsd-3-clause 2 modified modified bsd licen[cs]e
bsd-3-clause 2 new new bsd licen[cs]e
bsd-3-clause 3 endorse neither the names? of .{1,80} may be used to endorse or promote products
bsd-4-clause 2 bsd bsd 4 clause( licen[cs]e)?
bsd-4-clause 2 original original bsd licen[cs]e
bsd-redistribution 3 redistribution redistribution and use in source and binary forms with or without modification
busl-1.1 2 business business source licen[cs]e( 1 1)?
busl-1.1 3 busl busl 1 1
bzip2 2 bzip2 bzip2( and libbzip2)? licen[cs]e
caldera 2 caldera caldera licen[cs]e
catosl 2 computer computer associates trusted open source licen[cs]e
cc0-1.0 3 cc0 cc0( 1 0)?( universal)?
cc0-1.0 2 commons creative commons (zero|public domain dedication)
cc-by 2 commons creative commons attribution( [1-4] [05])?( international| unported| generic)?( licen[cs]e)?
cc-by 3 cc cc by( [1-4] [05])?
cc-by-nc 2 commons creative commons attribution non ?commercial( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-nc 3 cc cc by nc( [1-4] [05])?
cc-by-nc-nd 2 commons creative commons attribution non ?commercial no ?deriv(ative|ative work)?s?( [1-4] [05])?
cc-by-nc-nd 3 cc cc by nc nd( [1-4] [05])?
cc-by-nc-sa 2 commons creative commons attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc-sa 3 cc cc by nc sa( [1-4] [05])?
cc-by-nd 2 commons creative commons attribution no ?deriv(ative|ative work)?s?( [1-4] [05])?
cc-by-nd 3 cc cc by nd( [1-4] [05])?
cc-by-sa 2 commons creative commons attribution share ?alike( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-sa 3 cc cc by sa( [1-4] [05])?
cc 1 commons creative commons( licen[cs]e)?
cddl-1.0 3 cddl cddl( v)?( 1 [01])?
cddl-1.0 2 distribution common development and distribution licen[cs]e( version)?( 1 [01])?
cdla-permissive 2 community community data licen[cs]e agreement permissive( version)?( [12] 0)?
cdla-sharing 2 community community data licen[cs]e agreement sharing( version)?( 1 0)?
cecill 2 cecill cecill( [abc])?( free software)? licen[cs]e( agreement)?
cecill 3 cecill licence cecill( [abc])?
clear-bsd 2 clear clear bsd licen[cs]e
commons-clause 2 clause commons clause( licen[cs]e)?( condition)?( v1 0)?
cpal-1.0 2 attribution common public attribution licen[cs]e( version)?( 1 0)?
cpl-1.0 2 common common public licen[cs]e( v(ersion)?)?( ?1 0)?
cua-opl 2 cua cua office public licen[cs]e
curl 2 curl curl licen[cs]e
dual 1 dual dual licen[cs](ed|e|ing)
ecl-2.0 2 educational educational community licen[cs]e( version)?( [12] 0)?
efl-2.0 2 eiffel eiffel forum licen[cs]e( version)?( [12])?
elastic-2.0 2 elastic elastic licen[cs]e( v(ersion)?)?( ?2( 0)?)?
entessa 2 entessa entessa public licen[cs]e
epl-1.0 3 epl epl (v ?)?1 0
epl-1.0 3 epl1 epl1 0
epl-1.0 2 eclipse eclipse public licen[cs]e( v(ersion)?)? ?1 0
epl-2.0 3 epl epl (v ?)?2 0
epl-2.0 3 epl2 epl2 0
epl-2.0 2 eclipse eclipse public licen[cs]e( v(ersion)?)? ?2 0
epl 1 eclipse eclipse public licen[cs]e
edl-1.0 2 eclipse eclipse distribution licen[cs]e( v(ersion)?)?( ?1 0)?
eudatagrid 2 datagrid eu datagrid software licen[cs]e
eupl 2 union european union public licen[cs]e( v(ersion)?)?( ?1 [012])?
eupl 3 eupl eupl( v( ?1 [012])?| 1 [012])?
eupl 3 eupl1 eupl1 [012]
fair 2 fair fair licen[cs]e
frameworx 2 frameworx frameworx( open)? licen[cs]e
freetype 2 freetype freetype (project )?licen[cs]e
ftl 3 ftl licen[cs]e identifier ftl
gfdl 2 documentation (gnu )?free documentation licen[cs]e( version)?( 1 [123])?
gfdl 3 gfdl gfdl( 1 [123])?
gpl 1 general general public license
gpl 3 gnu under the terms of the gnu general public licen[cs]e
gpl 3 gpl (licen[cs]ed|released|distributed) under (the )?(gnu )?gpl
gpl 1 gpl (gnu )?gpl
gpl-1.0 2 gpl (gnu )?gpl (v|version )?1( 0)?( only| or later)?
gpl-2.0 3 gpl gpl 2 0( only| or later)?
gpl-2.0 2 gpl (gnu )?gpl (v|version )?2( only| or later)?
gpl-2.0 3 gplv2 gplv2
gpl-2.0 2 general (gnu )?general public licen[cs]e v(ersion)? ?2( 0)?( only| or later)?
gpl-2.0 3 general general public licen[cs]e as published by the free software foundation either version 2
gpl-3.0 3 gpl gpl 3 0( only| or later)?
gpl-3.0 2 gpl (gnu )?gpl (v|version )?3( only| or later)?
gpl-3.0 3 gplv3 gplv3
gpl-3.0 2 general (gnu )?general public licen[cs]e v(ersion)? ?3( 0)?( only| or later)?
gpl-3.0 3 general general public licen[cs]e as published by the free software foundation either version 3
gpl-classpath 3 classpath with( the)? classpath exception
gpl-linking 3 linking with( a)? (special )?linking exception
hpnd 2 historical historical permission notice and disclaimer
ibm-pl 2 ibm ibm public licen[cs]e( version)?( 1 0)?
icu 2 icu icu licen[cs]e
ijg 2 jpeg independent jpeg group licen[cs]e
imlib2 2 imlib2 imlib2 licen[cs]e
intel 2 intel intel open source licen[cs]e
ipa 2 ipa ipa font licen[cs]e
isc 2 isc isc licen[cs]e
isc 3 isc licen[cs]e identifier isc
isc 3 fee permission to use copy modify and or distribute this software for any purpose with or without fee
jasper 2 jasper jasper( [12] 0)? (software )?licen[cs]e
json 2 json json licen[cs]e
json 3 evil the software shall be used for good not evil
latex-lppl 2 latex latex project public licen[cs]e( version)?( 1 [0-3][abc]?)?
latex-lppl 3 lppl lppl( 1 [0-3][abc]?)?
lgpl-2.0 2 library (gnu )?library general public licen[cs]e( v(ersion)? ?2( 0)?)?
lgpl-2.1 3 lgpl lgpl (v ?)?2 1( only| or later)?
lgpl-2.1 3 lgpl2 lgpl2 1( only| or later)?
lgpl-2.1 2 lesser (gnu )?lesser general public licen[cs]e v(ersion)? ?2 1
lgpl-3.0 3 lgpl lgpl (v ?)?3( 0)?( only| or later)?
lgpl-3.0 3 lgpl3 lgpl3( 0)?( only| or later)?
lgpl-3.0 3 lgplv3 lgplv3
lgpl-3.0 2 lesser (gnu )?lesser general public licen[cs]e v(ersion)? ?3( 0)?
lgpl 2 lesser (gnu )?lesser general public licen[cs]e
lgpl 1 lgpl (gnu )?lgpl
libpng 2 libpng libpng licen[cs]e
libpng 2 png png reference library licen[cs]e
libtiff 2 libtiff libtiff licen[cs]e
liliq 2 québec licence libre du québec
llama 2 llama llama( [234])? community licen[cs]e( agreement)?
lucent 2 lucent lucent public licen[cs]e( version)?( 1 0[2]?)?
miros 2 miros miros licen[cs]e
mit 1 mit mit license
mit 3 mit (licen[cs]ed|released|distributed|available) under (the )?(terms of the )?mit licen[cs]e
mit 3 mit licen[cs]e identifier mit
mit 3 charge permission is hereby granted free of charge to any person obtaining a copy of this software
mit 2 expat expat licen[cs]e
mit-0 2 attribution mit no attribution licen[cs]e
mit-0 3 mit licen[cs]e identifier mit 0
motosoto 2 motosoto motosoto( open source)? licen[cs]e
mpl-1.0 2 mozilla mozilla public licen[cs]e v(ersion)? ?1 0
mpl-1.1 2 mozilla mozilla public licen[cs]e v(ersion)? ?1 1
mpl-1.1 3 mpl mpl (v ?)?1 1
mpl-1.1 3 mpl1 mpl1 1
mpl-2.0 3 mpl mpl (v ?)?2 0
mpl-2.0 3 mpl2 mpl2 0
mpl-2.0 2 mozilla mozilla public licen[cs]e v(ersion)? ?2 0
mpl-2.0 3 mozilla subject to the terms of the mozilla public licen[cs]e
mpl 1 mozilla mozilla public licen[cs]e
ms-pl 2 microsoft microsoft public licen[cs]e( ms pl)?
ms-rl 2 reciprocal microsoft reciprocal licen[cs]e( ms rl)?
mulan-2.0 2 mulan mulan permissive software licen[cs]e( v(ersion)?)?( ?[12])?
multics 2 multics multics( software)? licen[cs]e
nasa-1.3 2 nasa nasa open source agreement( version)?( 1 3)?
naumen 2 naumen naumen public licen[cs]e
ncsa 2 illinois university of illinois( ncsa)? open source licen[cs]e
ncsa 2 ncsa ncsa open source licen[cs]e
nethack 2 nethack nethack general public licen[cs]e
netscape 2 netscape netscape public licen[cs]e( version)?( 1 [01])?
nokia 2 nokia nokia open source licen[cs]e
noncommercial 1 commercial for non commercial (use|purposes) only
noncommercial 1 noncommercial for noncommercial (use|purposes) only
nposl-3.0 2 profit non profit open software licen[cs]e( 3 0)?
ntp 2 ntp ntp licen[cs]e
oclc-2.0 2 oclc oclc research public licen[cs]e( 2 0)?
odbl-1.0 2 database open data(base| commons open database) licen[cs]e( odbl)?( v?1 0)?
odbl-1.0 3 odbl odbl( v?1 0)?
odc-by 2 commons open data commons attribution licen[cs]e( v?1 0)?
odc-pddl 2 dedication (open data commons )?public domain dedication and licen[cs]e
ofl-1.1 2 font (sil )?open font licen[cs]e( v(ersion)?)?( ?1 [01])?
ofl-1.1 3 ofl ofl 1 [01]
ogl-uk 2 government open government licen[cs]e( v(ersion)?)?( ?[123]( 0)?)?
openldap 2 openldap openldap public licen[cs]e( version)?( 2 [0-8])?
openssl 2 openssl openssl( ssleay)? licen[cs]e
osl-3.0 2 software open software licen[cs]e( v(ersion)?)?( ?[123] [01])?
osl-3.0 3 osl osl 3 0
parity 2 parity parity public licen[cs]e( 7 0 0)?
php-3.01 2 php php licen[cs]e( v(ersion)?)?( ?3 0[1]?)?
polyform 2 polyform polyform (noncommercial|small business|shield|strict|perimeter) licen[cs]e( 1 0 0)?
postgresql 2 postgresql postgresql licen[cs]e
proprietary 1 proprietary proprietary( and confidential)?( software)? licen[cs]e
proprietary 2 confidential proprietary and confidential
proprietary 1 rights all rights reserved
psf-2.0 2 python python software foundation licen[cs]e( version)?( 2)?
psf-2.0 3 psf psf( licen[cs]e)?( 2 0)?
public-domain 2 domain (released|placed|dedicated) (in|into|to) the public domain
public-domain 1 domain public domain
python-2.0 2 python python licen[cs]e( 2 0)?
qpl-1.0 2 q q public licen[cs]e( version)?( 1 0)?
openrail 2 openrail (creativeml |bigscience |bigcode )?openrail m?( licen[cs]e)?
openrail 2 rail (open )?rail licen[cs]e
rpl-1.5 2 reciprocal reciprocal public licen[cs]e( version)?( 1 [15])?
rpsl 2 realnetworks realnetworks public source licen[cs]e
rscpl 2 ricoh ricoh source code public licen[cs]e
ruby 2 ruby ruby licen[cs]e
sissl 2 sun sun industry standards source licen[cs]e( version)?( 1 [12])?
sleepycat 2 sleepycat sleepycat( public)? licen[cs]e
spl-1.0 2 sun sun public licen[cs]e( version)?( 1 0)?
sspl-1.0 2 server server side public licen[cs]e( version)?( 1)?
sspl-1.0 3 sspl sspl( 1 0)?
sgi-b-2.0 2 sgi sgi free software licen[cs]e b( version)?( 2 0)?
simpl-2.0 2 simple simple public licen[cs]e( 2 0)?
sybase 2 sybase sybase open watcom public licen[cs]e
tcl 2 tcl tcl( tk)? licen[cs]e
unicode 2 unicode unicode licen[cs]e( agreement| v3)?
unlicense 2 unlicense (the )?unlicense
unlicense 3 unencumbered this is free and unencumbered software released into the public domain
upl-1.0 2 universal universal permissive licen[cs]e( v(ersion)?)?( ?1 0)?
vim 2 vim vim licen[cs]e
vovida 2 vovida vovida software licen[cs]e( v(ersion)?)?( ?1 0)?
w3c 2 w3c w3c (software( notice| and document notice)?( and)? )?licen[cs]e
watcom 2 watcom open watcom public licen[cs]e( 1 0)?
wtfpl 2 want do what the f ?[a-z]* you want to public licen[cs]e
wtfpl 3 wtfpl wtfpl( v?2)?
wxwindows 2 wxwindows wxwindows library licen[cs]e
x11 2 x11 (mit )?x11 licen[cs]e
xerox 2 xerox xerox licen[cs]e
xnet 2 x x net licen[cs]e
zend-2.0 2 zend zend( engine)? licen[cs]e( version)?( 2 0)?
zlib 2 zlib zlib( libpng)? licen[cs]e
zlib 3 misrepresented the origin of this software must not be misrepresented
zpl-2.1 2 zope zope public licen[cs]e( version)?( [12] [01])?
"""
