"""Hand-written PII test sentences, independent of the training data generator. All personal data is fictitious.

Each ground-truth span is annotated as «kind:value».
"""

import re

PII_SENTENCES = """
If the delivery is late, ring the depot on «phone:020 7946 0321» before noon.
Her mobile is «phone:07700 900461» but she rarely picks up.
Questions? «phone:(202) 555-0147», weekdays only.
You can reach Dr. Osei at «phone:312-555-0189» or by post.
Tel. «phone:030/5550172», Fax «phone:030/5550173»
Appelez le «phone:01 99 00 42 17» pour réserver.
Mi teléfono es «phone:612 34 56 78», llámame mañana.
Lost cat, answers to Miso. Text «phone:646.555.0113» if you see him!
Our toll-free line, «phone:1-800-555-0164», closes at nine.
cell: «phone:5035550128»
WhatsApp me on «phone:0491 570 156» when you land.
Emergency contact is my brother, phone «phone:555-0196».
Die Praxis erreichen Sie unter «phone:0171 3920045».
Landlord: Mr Adeyemi, «phone:(02) 5550 4321», flat 3.
From abroad dial «phone:+44 20 7946 0958» instead.
Name: R. Castillo; Phone: «phone:917 555 0142»; Shift: nights
The invoice is overdue, so please call «phone:415-555-0171» today.
Send the slides to «email:maria.k [at] example [dot] org» by Friday.
I'm «email:tomasz at example dot com» if anyone wants the data.
Bug reports go to «email:dev-team(at)example(dot)net».
Write to me at «email:j.okafor at example dot edu» with questions.
Maintainer: Lin Wei, «email:lwei AT example DOT org»
Reservations: «email:bookings @ example.fr»
Her old address, «email:priya_n84@mail.example.com», bounces.
PGP key on request from «email:sam {at} example.de».
(«email:hannah at physics dot example dot edu»)
Kontakt: «email:vorstand (at) example (dot) de»
cc «email:noor+lists@example.org» on every reply
IPv6 «ip:fe80::1» is my host
The attacker came back from «ip:203[.]0[.]113[.]77» an hour later.
sshd: accepted key for ana from «ip:2001:db8:4a2f::91c» port 50122
My laptop got «ip:fe80::1ff:fe23:4567:890a» on the office wifi.
Block «ip:198.51.100[.]23» at the firewall.
Last seen at «ip:192.0.2.146», twice.
The AAAA record points to «ip:2001:0db8:85a3:0000:0000:8a2e:0370:7334».
ping «ip:2001:db8::8» fails from the second floor
Edited anonymously by «ip:2001:db8:c0a:1200:5d3:e1f:77:ab04» last week.
Amex «card:3782 822463 10005», expires next May.
She read out «card:4111 1111 1111 1111» over the phone.
Charged to «card:371449635398431» on the third.
card no. «card:4222222222222» was declined
Use «card:5555.5555.5555.4444» for the deposit.
Diners Club «card:3056 930902 5904» is on file.
My credit card number is «card:4000 1234 5678 9011», I think.
Employee SSN: «national_id:219-09-9999»
His social security number, «national_id:457 55 5462», was printed on the badge.
Applicant «national_id:078-05-1120» has two dependants.
taxpayer id «national_id:321549876», filing jointly
Born 1961, «national_id:536-22-1047», resident of Spokane.
Rent goes to «iban:DE89 3704 0044 0532 0130 00» each month.
IBAN «iban:GB82WEST12345698765432», reference Smith
Merci de virer la somme sur «iban:FR14 2004 1010 0505 0001 3M02 606».
Refund to «iban:NL91 ABNA 0417 1643 00» please.
Cuenta: «iban:ES9121000418450200051332»
Donations: «iban:BE68 5390 0754 7034», thank you!
"""

NON_PII_SENTENCES = """
Look at this dot in the sky
Foo a::b here
scores 03 12 45 33 21
She stared at the dot on the map for an hour.
We met at Polka dot cafe after work.
He was laid off at a dot com in 2001.
Aim at each dot in turn, then at that dot at the top.
Printers were at best dot matrix back then.
They arrive at nine dot on, never late.
Point at one dot and hold it.
Call Face::add(x) before the destructor runs.
The slice xs[1::2] takes every second element.
In Haskell, f::a means that f has type a.
use cafe::bad; fn main() {}
A::B::C is a nested namespace.
The mix was 1:2:4 by volume.
Kick-off is at 19:45:00 sharp.
The adapter shows 3c:22:fb:90:1a:7e on its label.
Lottery numbers: 04 11 19 27 38 44
Fibonacci goes 13 21 34 55 89 and so on.
Rainfall in mm: 112 98 104 87
Row three reads 10 20 30 40.
The sets ended 25-21 23-25 25-19.
Measurements were 36-24-36 and 120 80 60.
Temperatures: 21.5 22.0 19.8 18.4
The city had 1 234 567 inhabitants at the last census.
Revenue rose to 12.450.000 euros.
Light travels 299 792 458 metres in a second.
Pi is roughly 3.14159265 and e is 2.7182818.
The summit is at 46.557600, 8.561000 on most maps.
It sold for $1250000.00 at auction.
The war of 1914-1918 changed that.
Published 2019-11-05, revised 03.02.2020.
Please call back after 2024-06-30 as we are closed.
Prizes in 1998 2002 2006 went to the same team.
ISBN 978-3-16-148410-0, second edition.
See doi 10.1000/1829304 for the proof.
Your order 702-555-0142 has shipped.
Tracking number 9400 1000 0000 1234 is not yet active.
Invoice no. 2048119375 is attached.
Part 123-45-6789 replaces the older bracket.
Windows build 10.0.19045.3803 has the fix.
Run npm install lodash@4.17.21 first.
Bought 200 shares @ 41.25 this morning.
The timestamp 1700000000000 is in milliseconds.
Barcode 4006381333931 belongs to a pen.
The ZIP code is 20500-0003.
Case AB12 3456 7890 was closed.
Patent 7654321 expired long ago.
The file is 1073741824 bytes long.
Enter the licence key 4821-7730-1956 when asked.
Nature 521, pages 1436-1444.
"""


def parse_labelled_sentences():
    """Yield each sentence with its annotations stripped, along with its ground-truth (kind, start, end) spans."""
    for annotated in filter(None, (PII_SENTENCES + NON_PII_SENTENCES).split("\n")):
        text, *parts = re.split("«([a-z_]+):(.*?)»", annotated)
        spans = []
        for kind, value, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
            spans.append((kind, len(text), len(text) + len(value)))
            text += value + trailing_text
        yield text, spans
