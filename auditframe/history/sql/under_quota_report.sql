SELECT *
FROM staff
WHERE upper(rtrim(employee, ' ')) IN (
    SELECT upper(rtrim(employee, ' '))
    FROM summary_history
    WHERE period = 201907
      AND 0::BIGINT + fast_track + refusal + second_approval + approval + medical_opinion
          + top_up < 5
)
