-- Dispatch rows that name a bus.
SELECT * FROM dispatch_rows WHERE bus_kind = 'text' AND regexp_matches(bus_text, '\d{3}')
