-- Each reading with the member's newest adherence record extracted no later than the reading.
WITH f AS (
  SELECT DISTINCT member_id, transaction_id, measure_code, pdc_rate, adherent_benefit_flag, date_of_extract
  FROM adherence_facts WHERE COLUMNS(*) IS NOT NULL
)
SELECT r.reading_id, r.member, r.count, r.read_at, f.transaction_id, f.measure_code, f.pdc_rate, f.adherent_benefit_flag, f.date_of_extract
FROM count_readings r LEFT JOIN f ON f.member_id = r.member AND f.date_of_extract <= r.read_at
QUALIFY row_number() OVER (PARTITION BY r.reading_id ORDER BY f.date_of_extract DESC NULLS LAST, encode(f.transaction_id) DESC) = 1
