WITH RECURSIVE {{archive}},
{{links}},
{{households}}
SELECT * FROM households
