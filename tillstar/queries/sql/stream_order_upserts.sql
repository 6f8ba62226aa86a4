SELECT * FROM corrected_headers
