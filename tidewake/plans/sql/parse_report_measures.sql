SELECT * FROM ({parsed_reports}) pr
