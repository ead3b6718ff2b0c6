SELECT *, NULL::VARCHAR AS error FROM targets
