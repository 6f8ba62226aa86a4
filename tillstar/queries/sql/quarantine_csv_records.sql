SELECT row_no, file_name, export_name, csv_text, reason FROM csv_records WHERE reason IS NOT NULL
