WITH {{archive}},
{{partial_profiles}}
SELECT *, {{labels}} FROM partials
