{{top_label}} AS most_watched,
{{taste_label}} AS customer_taste
