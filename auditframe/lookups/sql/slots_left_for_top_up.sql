SELECT id, period, employee,
       5::BIGINT - fast_track - refusal - second_approval - approval - medical_opinion AS free_slots
FROM summary_history
