-- uses: raw_latest
SELECT UserID AS user_id, CommunicationState AS communication_state,
       NavigationalStatus AS navigational_status, RateOfTurn AS rate_of_turn,
       Raim AS raim, Valid AS valid, PositionAccuracy AS position_accuracy, ClassBDsc AS class_bdsc,
       ClassBBand AS class_bband, ClassBUnit AS class_bunit, ClassBMsg22 AS class_bmsg22,
       ClassBDisplay AS class_bdisplay, extracted_at, unique_row_id
FROM raw_latest
