SELECT StructField.Id AS Id, StructField.Name AS Name, StructField.CurrentDateTime AS CurrentDateTime, StructField.EndDate AS EndDate,
  StructField.Event.Name AS Event_Name, StructField.Event.Description AS Event_Description,
  StructField.Event.StartDateTime AS Event_StartDateTime, StructField.Event.EndDateTime AS Event_EndDateTime,
  StructField.Event.Status AS Event_Status, StructField.Event.Traceback AS Event_Traceback,
  StructField.Details AS Details, min(timestamp) AS timestamp
FROM exec_log GROUP BY StructField
