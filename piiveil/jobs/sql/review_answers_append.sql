SELECT answer_id, table_name, column_name, answer, reviewer, answered_at FROM review_answers
