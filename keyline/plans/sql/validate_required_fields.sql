-- Adherence rows with the names of their null fields, in column order.
SELECT *, list_filter([
  CASE WHEN member_id IS NULL THEN 'member_id' END, CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
  CASE WHEN measure_code IS NULL THEN 'measure_code' END, CASE WHEN measure_description IS NULL THEN 'measure_description' END,
  CASE WHEN ndc_code IS NULL THEN 'ndc_code' END, CASE WHEN date_of_extract IS NULL THEN 'date_of_extract' END,
  CASE WHEN pdc_numerator IS NULL THEN 'pdc_numerator' END, CASE WHEN adherent_benefit_flag IS NULL THEN 'adherent_benefit_flag' END,
  CASE WHEN pdc_rate IS NULL THEN 'pdc_rate' END, CASE WHEN refills_used IS NULL THEN 'refills_used' END,
  CASE WHEN event_id IS NULL THEN 'event_id' END, CASE WHEN contributor_entity IS NULL THEN 'contributor_entity' END,
  CASE WHEN dataset_name IS NULL THEN 'dataset_name' END], lambda x: x IS NOT NULL) AS violations
FROM adherence_facts
